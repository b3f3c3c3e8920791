"""Customer name variants against a plain-Python computation of the same rule."""

from __future__ import annotations

import unicodedata
from collections import Counter

from lastmile.functions.text import normalize_name_text
from lastmile.plans.quality import customer_name_variants
from lastmile.sources.tables import read_table

from compare import canonical


def test_norm_is_idempotent():
    # Made-up names with decomposed accents, odd spacing and case.
    for name in ["Café  Lumière ", "  STRASSE  Co", "Ñandú\tOutdoor", "ß ẞ"]:
        once = normalize_name_text(name)
        assert normalize_name_text(once) == once
        assert once == " ".join(unicodedata.normalize("NFC", name).casefold().split())


def _expected(customers: list, shipper_names: list) -> list[tuple]:
    names = set(shipper_names)
    per_norm = Counter(normalize_name_text(n) for n in shipper_names)
    first = {}
    for n in sorted(shipper_names):
        first.setdefault(normalize_name_text(n), n)
    counts = Counter(customers)
    return [
        (c, first[normalize_name_text(c)], k)
        for c, k in counts.items()
        if c not in names and per_norm.get(normalize_name_text(c)) == 1
    ]


def test_variants_match_python(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        ships = read_table(spark, folder, "shipments")
        shippers = read_table(spark, folder, "shippers")
        customers = [r[0] for r in ships.select("customer").where("customer is not null").collect()]
        names = [r[0] for r in shippers.select("shipper_name").where("shipper_name is not null").collect()]
        got = canonical(customer_name_variants(ships, shippers).collect())
        assert got == canonical(_expected(customers, names))
        assert got
