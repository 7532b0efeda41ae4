"""Operators that turn raw text into training data for language models.

All follow three conventions. Extra columns pass through, unless overwritten by an output column of the same name.
Texts are processed in full regardless of length, and null text is treated as empty. Empty input produces an empty
result with the usual schema.
"""
