"""Batch jobs. Each one combines operators, writes its outputs and is safe to rerun."""
