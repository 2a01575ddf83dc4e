"""Spark jobs for crowdsourced image labelling: load, export, stream and analyse volunteers' records."""

__version__ = "0.1.0"
