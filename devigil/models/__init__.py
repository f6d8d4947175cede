"""The adverse-event data model: staging, dimensions, fact and problem marts, as DataFrame functions."""
