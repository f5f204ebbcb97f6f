"""Preparing text for language-model training: near-duplicate detection, quality and
toxicity scoring, language-model scores, source mixing, tokenising and chat formatting.

Operators take and return DataFrames and read only the columns they name, so other
columns may be present under any name.  ``forumlake.llm.jobs`` applies them to a folder
of tables.
"""
