"""Plans that run the live monitors over a stored backlog and return their output tables."""

from pyspark.sql import DataFrame, SparkSession

from tapemill.settings import BACKLOG_BATCH_ROWS
from tapemill.streaming import candles, prices, requests, resends, sessions
from tapemill.warehouse import Warehouse
