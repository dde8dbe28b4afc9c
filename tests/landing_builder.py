"""Build a small landing area (feed tables and file listing) from rows written in a test."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

FEEDS = {"customers": "customer_feed", "orders": "order_feed", "line_items": "line_item_feed"}
UTC = dt.timezone.utc


def line(obj) -> str:
    """A JSON line from a dict (or raw text passed through unchanged)."""
    return obj if isinstance(obj, str) else json.dumps(obj, ensure_ascii=False, separators=(",", ":"))


def build_landing(files: list[dict], catalog: list[tuple[str, str, float]] | None = None) -> str:
    """Write a landing area; each file is {entity, day, kind, ingested_at, lines: [obj|text]}.

    Returns the folder holding the feed tables, ``landing_files`` and ``product_catalog``.
    """
    folder = tempfile.mkdtemp(prefix="emporium-landing-")
    feed_rows = {e: {"file_path": [], "line_number": [], "value": []} for e in FEEDS}
    listing = {"file_path": [], "entity": [], "file_modified_at": [], "file_size_bytes": [], "ingested_at": []}
    for f in files:
        path = f"/landing/retail/{f['entity']}/{f['day']}/{f['entity']}_{f.get('kind', 'daily')}_p000.json"
        texts = [line(x) for x in f["lines"]]
        for i, text in enumerate(texts, start=1):
            feed_rows[f["entity"]]["file_path"].append(path)
            feed_rows[f["entity"]]["line_number"].append(i)
            feed_rows[f["entity"]]["value"].append(text)
        ingested = f["ingested_at"].replace(tzinfo=UTC)
        listing["file_path"].append(path)
        listing["entity"].append(f["entity"])
        listing["file_modified_at"].append(ingested - dt.timedelta(hours=3))
        listing["file_size_bytes"].append(sum(len(t.encode("utf-8")) + 1 for t in texts))
        listing["ingested_at"].append(ingested)
    for entity, cols in feed_rows.items():
        table = pa.table(
            {"file_path": pa.array(cols["file_path"], pa.string()),
             "line_number": pa.array(cols["line_number"], pa.int32()),
             "value": pa.array(cols["value"], pa.string())}
        )
        pq.write_table(table, os.path.join(folder, f"{FEEDS[entity]}.parquet"))
    ts = pa.timestamp("us", tz="UTC")
    pq.write_table(
        pa.table({"file_path": pa.array(listing["file_path"], pa.string()),
                  "entity": pa.array(listing["entity"], pa.string()),
                  "file_modified_at": pa.array(listing["file_modified_at"], ts),
                  "file_size_bytes": pa.array(listing["file_size_bytes"], pa.int64()),
                  "ingested_at": pa.array(listing["ingested_at"], ts)}),
        os.path.join(folder, "landing_files.parquet"),
    )
    catalog = catalog or [("Tea Kettle", "Kitchen", 25.99)]
    pq.write_table(
        pa.table({"product_name": [c[0] for c in catalog], "category": [c[1] for c in catalog],
                  "list_price": pa.array([c[2] for c in catalog], pa.float64())}),
        os.path.join(folder, "product_catalog.parquet"),
    )
    return folder
