"""Device vigilance on Spark: transforms raw adverse-event reports into a tested star schema and safety signals."""

__version__ = "0.1.0"
