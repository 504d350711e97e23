"""Dates, addresses and keys for the sample dataset. All are dummy values, not real secrets."""

from datetime import date, datetime

from pyspark.sql import SparkSession

from tidemark.functions.crypto import Cipher
from tidemark.scratch import new_scratch_path
from tidemark.sources.outbox import Outbox
from tidemark.sources.service import Credentials

# Events cover two weeks.
FIRST_HOUR = datetime(2024, 1, 22, 0)
LAST_HOUR = datetime(2024, 2, 4, 23)
FIRST_LOAD = datetime(2024, 1, 22, 0, 25)
LAST_LOAD = datetime(2024, 2, 5, 0, 25)
LAST_CHECK = datetime(2024, 2, 5, 0, 4)
EVENT_TRAINING_END = datetime(2024, 2, 1)

# The daily and weekly jobs run on the following Monday.
COLLECTOR_RUN = datetime(2024, 2, 5, 0, 0)
DIGEST_RUN = datetime(2024, 2, 5, 6, 10)
SHEET_LOAD = datetime(2024, 2, 5, 8, 30)
PREVIOUS_SHEET_LOAD = datetime(2024, 2, 4, 8, 30)
LEAD_TIME_TRAINING_END = datetime(2023, 12, 1)

# Tracker history covers Q4 2023; tracker polls cover the following five weeks.
FIRST_HISTORY_DAY = date(2023, 10, 2)
LAST_HISTORY_DAY = date(2023, 12, 31)
HISTORY_END = datetime(2024, 1, 1)
POLL_CUTOFF = datetime(2024, 1, 22)
TRACKER_RUN = datetime(2024, 2, 3)

CHANNEL = "ops"
DIGEST_TO = ("team@example.invalid",)
DIGEST_CC = ("leads@example.invalid",)

CREDENTIALS = Credentials(client_id=" client-01 ", client_secret=" test-secret ")
DETAILS_CIPHER = Cipher(key=bytes(range(0x00, 0x20)), iv=bytes(range(0x00, 0x10)))
NEXT_DETAILS_CIPHER = Cipher(key=bytes(range(0x20, 0x40)), iv=bytes(range(0x10, 0x20)))
AEAD_KEY = bytes(range(0x00, 0x20))


def create_outbox(spark: SparkSession) -> Outbox:
    """Create an empty outbox in a new scratch directory."""
    return Outbox(spark, new_scratch_path(spark, "outbox"))
