"""Text corpus preparation for language model training.

The operators filter, deduplicate, count, mix and pack documents. Unless documented otherwise,
each operator

- returns every input row, including duplicates and rows with null ids, with result columns added;
- overwrites input columns that share a name with a result, and passes the rest through unread;
- treats null text as an empty string, and never truncates text;
- returns an empty DataFrame with the usual schema for empty input.
"""
