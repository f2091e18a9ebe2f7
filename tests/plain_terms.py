"""Pure-Python reference promotion term parser: finds number tokens, then validates their format."""

import re
import unicodedata
from functools import cache
from operator import itemgetter

from shelfline.functions.text import WHITE_SPACE

COUNT = (r"(?!0+$)\d{1,3}", "")
MONEY = (r"\d{1,12}|\d{1,3}([.,]\d{3}){1,3}", " ?(?:d|₫|vnd|k)")
SLOTS = dict.fromkeys(["buy", "free", "quota"], COUNT) | {
    "percentage": (r"\d{1,3}([.,]\d\d?)?", " ?%"),
    "amount": MONEY,
    "spend": MONEY,
}
NUMBER_PATTERN = r"[0-9]+(?:[.,][0-9]+)*"


def normalize_text(text):
    decomposed = unicodedata.normalize("NFD", text.lower()).replace("đ", "d")
    unaccented = "".join(
        char for char in decomposed if unicodedata.category(char) != "Mn"
    )
    return re.sub(f"[{WHITE_SPACE}]+", " ", unaccented)


@cache
def pattern_of(phrase, at_end):
    def build_slot_pattern(match):
        return (
            f"(?P<{match[1]}>{NUMBER_PATTERN})(?P<{match[1]}_unit>{SLOTS[match[1]][1]})"
        )

    pattern = re.sub(
        r"\\\{(\w+)\\\}", build_slot_pattern, re.escape(normalize_text(phrase))
    )
    return re.compile(f"(?<![a-z0-9])(?={pattern}{'$' if at_end else '(?![a-z0-9])'})")


def extract_slots(text, phrase):
    """Return the slot values from the phrase's leftmost match, or None if there is no match."""
    number_spans = {match.span() for match in re.finditer(NUMBER_PATTERN, text)}
    for match in pattern_of(phrase["phrase"], phrase["at_end"]).finditer(text):
        slot_names = SLOTS.keys() & match.groupdict().keys()
        if all(
            match.span(n) in number_spans and re.fullmatch(SLOTS[n][0], match[n])
            for n in slot_names
        ):
            return {
                name: parse_slot_value(match[name], match[f"{name}_unit"].strip())
                for name in slot_names
            }
    return None


def parse_slot_value(number, unit):
    if unit == "%":
        return float(number.replace(",", "."))
    return int(re.sub("[.,]", "", number)) * (1000 if unit == "k" else 1)


def effective_price(price, kind, buy, free, quota, percentage, amount, spend):
    if not price:
        return None
    if kind == "multi_buy" and buy and free:
        return price * buy / (buy + free)
    if kind not in ("percent_off", "amount_off", "voucher", "member_rate"):
        return float(price)
    if percentage is not None:
        return max(price * (1 - percentage / 100), 0.0)
    return max(price - (amount or 0) / max(buy or 1, -(-(spend or 0) // price)), 0.0)


def reference_terms(note, price, phrases):
    parts = re.split(rf"[;\r\n]|\.(?![^{WHITE_SPACE}])", note)
    for clause_no, clause in enumerate(
        filter(None, (part.strip(WHITE_SPACE) for part in parts)), 1
    ):
        text = normalize_text(clause)
        term = {"kind": "other", **dict.fromkeys(SLOTS)}
        for phrase in sorted(phrases, key=itemgetter("phrase_rank"), reverse=True):
            if (values := extract_slots(text, phrase)) is not None:
                term |= values | {"kind": phrase["kind"] or term["kind"]}
        prices = {
            "price_after_promotion": price,
            "effective_price": effective_price(price, **term),
        }
        yield {"clause_no": clause_no, "clause": clause, **term, **prices}
