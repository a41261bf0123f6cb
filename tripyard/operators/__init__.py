"""Generic DataFrame transformations with no trip- or launch-specific logic."""
