"""Registry for looking up text models by name."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import SparkSession
from shopvoice.models.served import ServedModel

OFFLINE = "offline"

URL_SETTING = "spark.shopvoice.model.url"
NAME_SETTING = "spark.shopvoice.model.name"
TOKEN_VARIABLE_SETTING = "spark.shopvoice.model.tokenVariable"
RATE_SETTING = "spark.shopvoice.model.requestsPerSecond"
SENDERS_SETTING = "spark.shopvoice.model.senders"
