"""Logistic regression model for the probability that a flight departs 15 or more minutes late."""
