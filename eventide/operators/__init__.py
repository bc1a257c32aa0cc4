"""DataFrame operators: record codecs, tokens, keyed scans, windows and joins."""
