"""Column -> Column helpers: ``cleaning`` (labels, dates, minutes, sentinels), ``text``
(tokens, JSON maps) and ``time`` (UTC days)."""
