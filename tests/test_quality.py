from collections import Counter

from clickloom import schemas
from clickloom.analytics import quality
from clickloom.operators import log_quality
from tests.compare import count_rows, create_df

FILES = {
    "day-1": ["header", "a", "b", "c"],
    "day-1-again": ["header", "a", "b", "c"],
    "a-cut-short": ["header", "a"],
    "day-2": ["header", "a", "x"],
    "reordered": ["header", "b", "a"],
}


def test_detects_duplicate_log_files_by_content(spark):
    rows = [
        (name, n, line) for name, lines in FILES.items() for n, line in enumerate(lines)
    ]
    lines_df = create_df(spark, rows, schemas.LOG_LINES)
    expected_duplicates = Counter(
        [("day-1-again", 4, "day-1"), ("a-cut-short", 2, "day-1")]
    )
    assert count_rows(log_quality.find_resent_files(lines_df)) == expected_duplicates
    expected_rows = [row for row in rows if row[0] in ("day-1", "day-2", "reordered")]
    assert count_rows(log_quality.drop_resent_files(lines_df)) == Counter(expected_rows)


def test_maps_spelling_variants_to_catalog_product(spark):
    catalog_products = ["Kühl,Gum", "Kühl,Gum", "acme,soap", "Acme,Soap", ""]
    visited_products = [
        *("Kühl,Gum", "acme,soap", None),
        *("KÜHL,GUM", "KÜHL,GUM", "Kühl,Gum", " ACME, Soap\t", " "),
        *("Acme,\u00a0Soap", "Acme,\u3000Soap"),
        *("Kuhl,Gum", "Acme,Soaps"),
    ]
    misspelled_df = quality.find_misspelled_products(
        create_df(
            spark, [(product,) for product in visited_products], "product STRING"
        ),
        create_df(spark, enumerate(catalog_products), schemas.LIST_LINES),
    )
    assert count_rows(misspelled_df) == Counter(
        [
            ("KÜHL,GUM", "Kühl,Gum", 2),
            ("Kühl,Gum", "Kühl,Gum", 1),
            (" ACME, Soap\t", "Acme,Soap", 1),
            ("Acme,\u00a0Soap", "Acme,Soap", 1),
            ("Acme,\u3000Soap", "Acme,Soap", 1),
            (" ", "", 1),
        ]
    )
