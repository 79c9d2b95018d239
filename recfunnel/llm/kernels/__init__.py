"""The work on one bounded batch that the corpus operators do inside a task."""
