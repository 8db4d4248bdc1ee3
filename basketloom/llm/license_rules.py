"""Sentence patterns for public licenses, and rules that map sentence sequences to a license.

Patterns are matched against normalised text: lowercased, with each run of non-alphanumeric
characters replaced by a single space, and "licence" spelled "license".
"""

from typing import NamedTuple

# Ordered from most to least restrictive.
CATEGORIES = [
    "non_commercial",
    "no_derivatives",
    "copyleft",
    "weak_copyleft",
    "permissive",
    "public_domain",
]
# "All rights reserved" only determines the category when the text grants no license.
RESERVED = "reserved"

# Prefilter: every known sentence contains one of these keywords, so all other text is skipped.
KEYWORDS = (
    r"licen[cs]|copyright|reserved|redistribut|warrant|permission|public\W+domain"
    r"|creative\W*commons|\bcc\W*(?:by|0)\b|gpl|advertising\W+materials"
)


class Rule(NamedTuple):
    """Consecutive sentence IDs that identify a license; a ``?`` suffix marks an ID as optional."""

    license: str
    category: str
    sentences: str


_GRANT = (
    r"(?<!not )(?:(?:licensed|released|distributed|available|published|provided|modify it) under"
    r"|subject to|governed by|spdx license identifier|license)(?: the terms of)?(?: the| an?)?"
)
_CC = r"(?:cc by|creative commons attribution|creativecommons org licenses by)"
_NC = " (?:nc|non ?commercial)"
_SA = " (?:sa|share ?alike)"
_ND = " (?:nd|no ?deriv(?:ative)?s)"
_CC_NAME = (
    rf"{_CC}(?:{_NC})?(?:{_SA}|{_ND})?(?: international)?(?: public)?(?: license)?"
)
_CC_VERSIONS = {
    "One": "1.0",
    "Two": "2.0",
    "TwoFive": "2.5",
    "Three": "3.0",
    "Four": "4.0",
}
_FSF = r"(?: a?l?gpl)?(?: as published by the free software foundation)?(?: either)?"
_GPL = rf"{_GRANT} (?:gnu )?(?:general public license|gpl)"
_LGPL = rf"{_GRANT} (?:gnu )?(?:(?:lesser|library) general public license|lgpl)"


def _version_pattern(version: str) -> str:
    return rf"(?: version | ?v ?| ){version}"


def _build_cc_version_rules(license: str, category: str, sentences: str) -> list[Rule]:
    """Build one rule per version of a Creative Commons license, then an unversioned fallback."""
    versioned_rules = (
        Rule(f"{license}-{version}", category, f"{sentences} Cc{name}")
        for name, version in _CC_VERSIONS.items()
    )
    return [*versioned_rules, Rule(license, category, sentences)]


SENTENCES = {
    "AllRightsReserved": r"all rights reserved",
    "MitNamed": (
        rf"{_GRANT} (?:mit|expat)(?: style)?(?: license|$)|identifier mit|^(?:the )?mit license"
    ),
    "MitGrant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "MitKeepNotice": r"above copyright notice and this permission notice .{0,40}shall be included",
    "IscGrant": r"permission to use copy modify and(?: or)? distribute this software for any",
    "AsIs": r"(?:is provided|on an) .{0,80}?as is .{0,60}?warrant(?:y|ies)",
    "BsdGrant": r"redistribution and use in source and binary forms",
    "BsdSource": r"redistributions of source code must retain",
    "BsdBinary": r"redistributions in binary form must reproduce",
    "BsdAdvertising": r"all advertising materials mentioning features or use of this software",
    "BsdNoEndorsement": r"be used to endorse or promote products derived from this software",
    "BsdTwoNamed": rf"{_GRANT} (?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "BsdThreeNamed": rf"{_GRANT} (?:bsd 3 clause|3 clause bsd|(?:new|modified) bsd)",
    "ApacheGrant": rf"{_GRANT} apache(?: software)?(?: license)?{_version_pattern('2')}",
    "ApacheCompliance": r"you may not use this file except in compliance with the license",
    "ApacheCopy": r"you may obtain a copy of the license at",
    "GplGrant": rf"{_GPL}(?:v[0-9])?",
    "GplTwo": rf"{_GPL}{_FSF}{_version_pattern('2')}",
    "GplThree": rf"{_GPL}{_FSF}{_version_pattern('3')}",
    "LgplGrant": rf"{_LGPL}(?:v[0-9])?",
    "LgplTwoOne": rf"{_LGPL}{_FSF}{_version_pattern('2 1')}",
    "LgplThree": rf"{_LGPL}{_FSF}{_version_pattern('3')}",
    "AgplGrant": rf"{_GRANT} (?:gnu )?(?:affero general public license|agpl(?:v3)?)",
    "OrLater": r"or (?:at your option )?any later version|[0-9] or later",
    "MplGrant": rf"{_GRANT} (?:mozilla public license|mpl){_version_pattern('2')}",
    "EplGrant": rf"{_GRANT} (?:eclipse public license|epl){_version_pattern('2')}",
    "BoostGrant": rf"{_GRANT} (?:boost software license|bsl 1 0)",
    "CcBy": _CC,
    "CcNonCommercial": rf"{_CC}{_NC}",
    "CcShareAlike": rf"{_CC}(?:{_NC})?{_SA}",
    "CcNoDerivatives": rf"{_CC}(?:{_NC})?{_ND}",
    **{
        f"Cc{name}": _CC_NAME + _version_pattern(version.replace(".", " "))
        for name, version in _CC_VERSIONS.items()
    },
    "CcZero": rf"{_GRANT} (?:cc ?0|creative commons zero)|cc0 1 0",
    "UnlicenseGrant": rf"{_GRANT} unlicense|free and unencumbered software",
    "PublicDomain": r"(?<!not )(?:released|dedicated|placed) (?:in|into|to) the public domain",
}

# Rules are applied in order; a sentence consumed by one rule cannot match a later one.
RULES = [
    Rule("BSD-4-Clause", "permissive", "BsdGrant BsdSource BsdBinary BsdAdvertising"),
    Rule("BSD-3-Clause", "permissive", "BsdGrant BsdSource BsdBinary BsdNoEndorsement"),
    Rule("BSD-2-Clause", "permissive", "BsdGrant BsdSource BsdBinary"),
    Rule("BSD-3-Clause", "permissive", "BsdThreeNamed"),
    Rule("BSD-2-Clause", "permissive", "BsdTwoNamed"),
    Rule("MIT", "permissive", "MitGrant MitKeepNotice AsIs?"),
    Rule("MIT", "permissive", "MitNamed"),
    Rule("ISC", "permissive", "IscGrant AsIs"),
    Rule("Apache-2.0", "permissive", "ApacheGrant ApacheCompliance? ApacheCopy? AsIs?"),
    Rule("BSL-1.0", "permissive", "BoostGrant"),
    Rule("AGPL-3.0-or-later", "copyleft", "AgplGrant OrLater"),
    Rule("AGPL-3.0-only", "copyleft", "AgplGrant"),
    Rule("GPL-3.0-or-later", "copyleft", "GplGrant GplThree OrLater"),
    Rule("GPL-3.0-only", "copyleft", "GplGrant GplThree"),
    Rule("GPL-2.0-or-later", "copyleft", "GplGrant GplTwo OrLater"),
    Rule("GPL-2.0-only", "copyleft", "GplGrant GplTwo"),
    Rule("GPL-1.0-or-later", "copyleft", "GplGrant"),
    Rule("LGPL-3.0-or-later", "weak_copyleft", "LgplGrant LgplThree OrLater"),
    Rule("LGPL-3.0-only", "weak_copyleft", "LgplGrant LgplThree"),
    Rule("LGPL-2.1-or-later", "weak_copyleft", "LgplGrant LgplTwoOne OrLater"),
    Rule("LGPL-2.1-only", "weak_copyleft", "LgplGrant LgplTwoOne"),
    Rule("LGPL-2.0-or-later", "weak_copyleft", "LgplGrant"),
    Rule("MPL-2.0", "weak_copyleft", "MplGrant"),
    Rule("EPL-2.0", "weak_copyleft", "EplGrant"),
    *_build_cc_version_rules(
        "CC-BY-NC-SA", "non_commercial", "CcBy CcNonCommercial CcShareAlike"
    ),
    *_build_cc_version_rules(
        "CC-BY-NC-ND", "non_commercial", "CcBy CcNonCommercial CcNoDerivatives"
    ),
    *_build_cc_version_rules("CC-BY-NC", "non_commercial", "CcBy? CcNonCommercial"),
    *_build_cc_version_rules("CC-BY-SA", "copyleft", "CcBy? CcShareAlike"),
    *_build_cc_version_rules("CC-BY-ND", "no_derivatives", "CcBy? CcNoDerivatives"),
    *_build_cc_version_rules("CC-BY", "permissive", "CcBy"),
    Rule("CC0-1.0", "public_domain", "PublicDomain? CcZero"),
    Rule("Unlicense", "public_domain", "UnlicenseGrant PublicDomain?"),
    Rule("Public-Domain", "public_domain", "PublicDomain"),
    Rule("All-Rights-Reserved", RESERVED, "AllRightsReserved"),
]
