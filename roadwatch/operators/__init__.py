"""Detectors and analytical views over position reports."""
