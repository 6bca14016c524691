"""Builder for small, hand-written bank datasets. All ids, tokens and amounts are synthetic."""

from __future__ import annotations

import json
import os
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerpulse.functions.times import epoch_ms
from ledgerpulse.sources import schemas
from ledgerpulse.sources.schemas import (
    ALL_FEEDS,
    RAW_SCHEMA,
    RAW_TABLE,
    Feed,
    camel_case,
)

START = datetime(2025, 6, 1, tzinfo=UTC)
EARLIEST = datetime.min.replace(tzinfo=UTC)
LATEST = datetime.max.replace(tzinfo=UTC)

_file_counter = count(1)


def append_file(table: Path, schema: str, rows: list[dict]) -> None:
    """Append one Parquet file to a table, with a later modification time than all previous files."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    decimal_columns = [
        field.name for field in arrow_schema if pa.types.is_decimal(field.type)
    ]
    converted_rows = [
        {
            **row,
            **{
                name: Decimal(str(row[name]))
                for name in decimal_columns
                if row.get(name) is not None
            },
        }
        for row in rows
    ]
    file_number = next(_file_counter)
    table.mkdir(parents=True, exist_ok=True)
    file_path = table / f"part-{file_number:05d}.parquet"
    pq.write_table(pa.Table.from_pylist(converted_rows, arrow_schema), file_path)
    os.utime(file_path, (START.timestamp() + file_number,) * 2)


def serialize_payload(feed: Feed, row: dict) -> str:
    """Serialize a row to the JSON payload format of the feed's topic."""

    def serialize_value(name: str, value: Any) -> Any:
        if isinstance(value, datetime):
            return value.isoformat() if name == feed.iso_time else epoch_ms(value)
        if isinstance(value, date):
            return (value - date(1970, 1, 1)).days
        if name == "counterparts" and value:
            return {
                token: entry
                and {camel_case(field): item for field, item in entry.items()}
                for token, entry in value.items()
            }
        return value

    row_image = {
        feed.json_name(name): serialize_value(name, row[name])
        for name in feed.fields
        if name in row
    }
    return json.dumps(
        {"before": None, "after": row_image or None} if feed.enveloped else row_image
    )


class BankDataBuilder:
    """Collects test rows by feed. Each arrives one second after the previous row unless ``at`` is set."""

    def __init__(self):
        self.rows: dict[Feed, list[dict]] = defaultdict(list)
        self.now = START
        self._seq = count(10, 3)

    def add(self, feed: Feed, at: datetime | None = None, **fields: Any) -> int:
        """Add a row and return its ``seq``, which is unique across all feeds."""
        self.now = at or self.now + timedelta(seconds=1)
        row = {"seq": next(self._seq), "record_ts": self.now, **fields}
        if feed in schemas.ACTIVITY_FEEDS and fields:
            row.setdefault(feed.iso_time, self.now)
        self.rows[feed].append(row)
        return row["seq"]

    def pay(self, customer_id: str, amount: float | None, **fields: Any) -> int:
        return self.add(
            schemas.TRANSACTIONS, customer_id=customer_id, amount=amount, **fields
        )

    def use_app(self, customer_id: str, **fields: Any) -> int:
        return self.add(schemas.APP_EVENTS, customer_id=customer_id, **fields)

    def account(self, customer_id: str, balance: float | None, **fields: Any) -> int:
        fields = {"current_balance": balance, "status": "active"} | fields
        return self.add(schemas.ACCOUNTS, customer_id=customer_id, **fields)

    def card(self, customer_id: str, card_id: str, **fields: Any) -> int:
        fields = {"card_type": "credit", "status": "active"} | fields
        return self.add(
            schemas.CARDS, customer_id=customer_id, card_id=card_id, **fields
        )

    def crm(self, customer_id: str, **fields: Any) -> int:
        return self.add(schemas.CRM_PROFILES, customer_id=customer_id, **fields)

    def loan(self, customer_id: str, **fields: Any) -> int:
        return self.add(schemas.LOANS, customer_id=customer_id, **fields)

    def baseline(
        self, customer_id: str, computed_at: int | None = 1, **fields: Any
    ) -> int:
        return self.add(
            schemas.BASELINES,
            customer_id=customer_id,
            computed_at=computed_at,
            **fields,
        )

    def land(
        self, data_dir: Path, since: datetime = EARLIEST, until: datetime = LATEST
    ) -> str:
        """Append the rows that arrived in ``[since, until)`` to the landed and the raw tables."""
        raw_records = []
        for feed in ALL_FEEDS:
            rows = [row for row in self.rows[feed] if since <= row["record_ts"] < until]
            append_file(data_dir / f"{feed.table}.parquet", feed.schema, rows)
            raw_records += [
                {
                    **row,
                    "topic": feed.topic,
                    "partition_no": 0,
                    "payload": serialize_payload(feed, row),
                }
                for row in rows
            ]
        append_file(data_dir / f"{RAW_TABLE}.parquet", RAW_SCHEMA, raw_records)
        return str(data_dir)
