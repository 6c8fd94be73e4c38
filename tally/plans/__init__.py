"""The four report families, written as DataFrame-to-DataFrame functions."""
