"""Tests for the column functions, using fixed examples and Python reference implementations."""

import random
import re
import sys
import unicodedata
from decimal import Decimal
from fractions import Fraction
from urllib.parse import urljoin

from pyspark.sql.functions import col, lower

from shelfline.functions import links, names, prices, text


def evaluate(spark, column_fn, inputs, schema="value STRING"):
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    df = spark.createDataFrame(rows, schema)
    return [row[0] for row in df.select(column_fn(*map(col, df.columns))).collect()]


def assert_examples(spark, column_fn, examples, schema="value STRING"):
    assert dict(zip(examples, evaluate(spark, column_fn, examples, schema))) == examples


def test_capacity(spark):
    examples = {
        "thùng 24 lon bia 330ml": "330ml",
        "bia 33\xa0 cl": "33cl",
        "33cl hay 500 ml": "500ml",
        "12 classic": "12cl",
        "0.5ml": "5ml",
        "0330ml": "0330ml",
        "1l": "",
        "٣٣ml": "",
        "": "",
    }
    assert_examples(spark, names.capacity, examples)


def test_millilitres(spark):
    examples = {
        "330ml": 330,
        "33cl": 330,
        "099999cl": 999_990,
        "100000ml": None,
        "0ml": None,
        "": None,
    }
    assert_examples(spark, names.millilitres, examples | {"9" * 30 + "ml": None})


def test_pack_count(spark):
    examples = {
        "thùng 12 gồm 24 lon 330ml": "24",
        "20 x 330ml + 4\nchai": "4",
        "505 hộp 12 330 ml": "12",
        "lốc06": "06",
        "330 ml x24": "24",
        "330ml": "",
        "1664 chai 33cl": "1664",
        "": "",
    }
    assert_examples(spark, names.pack_count, examples)
    assert_examples(
        spark, names.allowed_packing, {"24": "24", "06": "1", "18": "1", "": "1"}
    )


def test_unit_extraction(spark):
    decomposed = unicodedata.normalize("NFD", "thùng 24")
    assert_examples(
        spark,
        names.unit_in_name,
        {
            "chai lon thùng": "Thùng",
            "chai blonde": "Lon",
            "chai": "Chai",
            decomposed: "",
        },
    )
    assert_examples(
        spark,
        names.unit_in_label,
        {"Bán theo : Chai: 1": "Chai: 1", "\xa0Hộp\n": "Hộp", "Bán:": "", None: ""},
    )


def test_product_key_and_code(spark):
    key_examples = {
        ("Sóc Đỏm", "330ml", "24"): "SÓCĐỎM_330ML_24",
        ("", "33cl", "6"): "33CL_6",
        ("", "", "1"): "1",
    }
    assert_examples(
        spark, names.product_key, key_examples, "a STRING, b STRING, c STRING"
    )
    assert_examples(
        spark,
        names.product_code,
        {("pelko", "1", ""): "pelko_1_da39a3ee"},
        "a STRING, b STRING, c STRING",
    )


def test_amount_parsing(spark):
    examples = {
        "286.000đ /12 lon": 286_000,
        "286.000₫ /12": 28_600_012,
        "286.000Đ /12": 28_600_012,
        "Giá được 5.000đ": 0,
        "9" * 18: 10**18 - 1,
        "0" * 18 + "1": 0,
        "": 0,
        None: 0,
    }
    assert_examples(spark, prices.amount, examples)


def test_stated_percent_parsing(spark):
    examples = {
        "-10% mua 2 giảm 15%": "15%",
        "-08,50%": "8.5%",
        "6.0\xa0%": "6%",
        "2.345.6%": "345.6%",
        "100%": "100%",
        "00.00%": "0%",
        "0,050%": "0.05%",
        "5.%": "",
        "100": "",
        "7" * 50_000 + " 3%": "3%",
    }
    assert_examples(spark, prices.stated_percent, examples)


def test_implied_percent_rounds_exactly(spark):
    def reference_percent(price, current_price):
        if not price > current_price > 0:
            return ""
        basis_points = round(Fraction(10_000 * (price - current_price), price))
        return f"{(Decimal(basis_points) / 100).normalize():f}%"

    rng = random.Random(1)
    pairs = [
        (1600, 1566),
        (200, 175),
        (4000, 3893),
        (10**5, 10**5 - 1),
        (10**18 - 1, 1),
        (5, 0),
        (0, 0),
        (4, 9),
    ]
    pairs += [(8 * 10**17, 8 * 10**17 - 17 * 10**15 + offset) for offset in (-1, 0, 1)]
    pairs += [
        (price, rng.randrange(price))
        for price in (20_000, 10**18 - 1)
        for _ in range(200)
    ]
    assert_examples(
        spark,
        prices.implied_percent,
        {pair: reference_percent(*pair) for pair in pairs},
        "a LONG, b LONG",
    )


def test_normalize_text_matches_nfd_reference_for_stable_characters(spark):
    def reference_normalize(value):
        base_chars = (
            char
            for char in unicodedata.normalize("NFD", value.lower())
            if unicodedata.category(char) != "Mn"
        )
        return " ".join(re.findall("[a-z0-9]+", "".join(base_chars)))

    # Java and Python use different Unicode versions, so test only characters whose category is
    # the same as in Unicode 3.2.
    characters = [
        character
        for character in map(chr, range(sys.maxunicode))
        if unicodedata.category(character)
        == unicodedata.ucd_3_2_0.category(character)
        not in ("Cn", "Cs", "Co")
    ]
    values = [f"a{character}b" for character in characters[:9000]] + [
        "đậm đà",
        " Weiß,  x ",
        "",
        "a".join(characters),
    ]
    assert_examples(
        spark,
        lambda value: text.normalize_text(lower(value)),
        {value: reference_normalize(value) for value in values},
    )


def test_trimming_removes_only_unicode_whitespace(spark):
    whitespace = "".join(
        c
        for c in map(chr, range(0x4000))
        if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
    )
    unchanged = "\N{ZERO WIDTH SPACE}a \x1f"
    assert_examples(
        spark,
        text.trimmed,
        {f"{whitespace}a  b{whitespace}": "a  b", unchanged: unchanged, None: ""},
    )


def test_resolve_url_follows_rfc_3986(spark):
    def resolve(href, base):
        return links.resolve_url(href, links.parse_base_url(base))

    hrefs = (
        "g ./g g/ /g //g ?y g?y #s g?y#s . ./ .. ../ ../g ../.. ../../../g".split()
        + "/./g /../g g. .g g.. ./../g".split()
    )
    hrefs += [
        "./g/.",
        "g/./h",
        "g/../h",
        "g?y/../x",
        "g#s/../x",
        "mailto:a",
        "bia đen/%41",
        "https://z/a/../b",
    ]
    bases = ["http://a/b/c/d?q", "https://a", "https://a/b/#f"]
    examples = {(href, base): urljoin(base, href) for href in hrefs for base in bases}
    examples |= {
        ("g//h/../i", bases[1]): "https://a/g//i",
        (" g?", bases[1]): "https://a/ g?",
    }
    assert_examples(spark, resolve, examples, "href STRING, base STRING")
