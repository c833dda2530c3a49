"""Preparing text corpora for language-model training.

Each module holds one operator, which takes and returns DataFrames: token counts by
section, benchmark decontamination, preference formatting, n-gram scoring, removal of
repeated passages, source mixing, quality rules, repeated-string removal, toxicity and
near-copy detection. ``queries`` applies them to the tables of a folder.
"""
