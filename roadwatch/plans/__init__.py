"""Whole jobs and runnable reports over a data folder."""
