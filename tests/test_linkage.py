"""Linking newly typed hotels to known addresses: accuracy with planted errors, and odd rows."""

from __future__ import annotations

import os
import random
import re

import pytest

from cellwise.operators.linkage import link_addresses
from cellwise.plans import tables

SCHEMA = "Id string, Address string, City string, Country string"


def plain(row) -> tuple[str, ...] | None:
    texts = row.Address, row.City, row.Country
    return None if None in texts else tuple("".join(t.lower().split()) for t in texts)


@pytest.fixture(scope="module")
def certain(spark):
    """Entries whose address is in the directory as typed, the hotels, and the addresses of each hotel Id."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    hotels, addresses = tables.hotels(spark, folder), {}
    for row in hotels.collect():
        addresses.setdefault(row.Id, set()).add(plain(row))
    known = set().union(*addresses.values()) - {None}
    entries = tables.load(spark, folder, "hotel_entries").select("Id", "Address", "City", "Country").distinct().collect()
    return [e for e in entries if plain(e) in known], entries, hotels, addresses


def another_letter(address: str, rng: random.Random) -> str:
    at = rng.choice([i for i, c in enumerate(address) if c.isalpha()])
    return address[:at] + rng.choice([c for c in "abcdefghijklmnopqrstuvwxyz" if c != address[at].lower()]) + address[at + 1:]


@pytest.mark.parametrize("change,least,most", [
    (lambda a, rng: a, 0.98, 1.0),
    (another_letter, 0.9, 1.0),
    (lambda a, rng: re.sub(r"^\s*\d+", "98765432", a), 0.0, 0.05),
], ids=["as typed", "a wrong letter", "another house number"])
def test_planted_errors(spark, certain, change, least, most):
    sure, entries, hotels, addresses = certain
    rng, ids = random.Random(5), {e.Id for e in sure}
    rows = [(e.Id, change(e.Address, rng) if e.Id in ids else e.Address, e.City, e.Country) for e in entries]
    links = {r.Id: r.match_id for r in link_addresses(spark.createDataFrame(rows, SCHEMA), hotels).collect()}
    linked = sum(links[e.Id] is not None and (most < 1 or plain(e) in addresses[links[e.Id]]) for e in sure)
    assert least <= linked / len(sure) <= most
