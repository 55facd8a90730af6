"""Operators and jobs that prepare text for training language models.

Nothing outside this subpackage imports it.
"""
