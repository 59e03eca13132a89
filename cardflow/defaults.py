"""Default parameters of the jobs.

These are the values the original stream jobs hard-coded; here every one of
them is an argument with this default.
"""

# Fraud rule: an amount strictly above LARGE directly after one strictly below SMALL.
SMALL_AMOUNT = 1.00
LARGE_AMOUNT = 500.00

# Tumbling event-time windows and the bounded-disorder watermark.
WINDOW = "2 minutes"
WINDOW_MS = 2 * 60 * 1000
WATERMARK_DELAY = "1 minute"
WATERMARK_DELAY_MS = 60 * 1000

# Resumable ingest commits progress this often.
CHECKPOINT_INTERVAL = "5 seconds"

# Topic and consumer-group defaults of the ingest jobs.
TOPIC = "card-tx"
GROUP = "tx-archive"

# Field names of a transaction record, as written in the JSON.
TRANSACTION_FIELDS = ("accountId", "timestamp", "amount")
