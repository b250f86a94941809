"""Preparing text for language-model training: one module per operation.

Every operation takes DataFrames with the names of their id and text columns, works on
whole texts and all rows, and returns a DataFrame. Rows with a null id or text, repeated
rows and empty tables are allowed; each module says what they give. Other columns of the
input are never looked at, whatever they are called, unless a docstring names them.
"""
