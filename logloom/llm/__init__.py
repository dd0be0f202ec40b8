"""Operators that turn a text corpus into training data.

Every operator takes DataFrames and returns one.  Documents have the columns
doc_id and text; other columns are carried along or left out, as each
operator's docstring says, and never clash with names used inside."""
