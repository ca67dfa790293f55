"""Building blocks of a text-corpus pipeline: main-text extraction, quality
scoring, near-copy removal, benchmark decontamination, secret and licence
scans, token counts, source mixing and token files.

Every operator takes DataFrames and the names of the columns it reads, and
works on whole texts and whole tables. ``jobs`` holds the named jobs that
apply them to the tables of a folder.
"""
