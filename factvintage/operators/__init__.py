"""Generic DataFrame operators with no company- or filing-specific logic."""
