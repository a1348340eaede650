"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with a string column ``text``. It also needs an integer column ``doc_id`` when
documents are matched to each other or to labels. Unless documented otherwise, every operator

* processes the full text without truncation, and treats null text as an empty string;
* returns one row per input row, including duplicate rows and null ids, so empty input produces empty output;
* passes all other columns through, including nulls. An added column overwrites any column of the same name.
"""
