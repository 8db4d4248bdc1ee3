"""Models trained on baskets, reviews and grader labels."""
