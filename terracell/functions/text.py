"""Place-name and media-text expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kerala's districts, in the order the text miner tries them as context.
DISTRICTS = [
    "Wayanad", "Idukki", "Palakkad", "Kannur", "Pathanamthitta", "Kollam",
    "Kottayam", "Thrissur", "Malappuram", "Kozhikode", "Kasargod", "Thiruvananthapuram",
]

# Generic words that are never taken as a place mention.
GENERIC_PLACE_WORDS = ["Kerala", "India", "State", "District", "Forest", "South", "North", "West", "East", "Wild", "News"]

# Species rules: first lowercase substring hit wins.
SPECIES_RULES = [
    (("elephant",), "Elephant"),
    (("tiger",), "Tiger"),
    (("boar",), "Wild Boar"),
    (("gaur", "bison"), "Gaur"),
    (("leopard",), "Leopard"),
]
UNKNOWN_SPECIES = "Unknown"

# News keyword search: the region word, any of the animals, any of the conflict words.
NEWS_REGION_WORD = "kerala"
NEWS_ANIMAL_WORDS = ["elephant", "tiger", "boar", "gaur"]
NEWS_CONFLICT_WORDS = ["attack", "conflict", "rampage", "destroy"]

# Scientific names of the tracked taxa mapped to the media miner's species labels.
TAXON_LABELS = {
    "Elephas maximus": "Elephant",
    "Panthera tigris": "Tiger",
    "Sus scrofa": "Wild Boar",
    "Bos gaurus": "Gaur",
}

WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def normalize_place(col: Column, separators: str = "-/") -> Column:
    """Normalise free-text place parts for geocoding.

    NULL becomes '', then: lowercase, delete each shortest ``(...)`` span, the ASCII ``separators`` become
    spaces, runs of Unicode white space collapse to one space, and the ends are trimmed.
    """
    s = F.lower(F.coalesce(col, F.lit("")))
    s = F.regexp_replace(s, r"\([^)]*\)", "")
    s = F.regexp_replace(s, "[" + "".join("\\" + ch for ch in separators) + "]", " ")
    s = F.regexp_replace(s, r"(?U)\s+", " ")
    return F.trim(s)


def words(col: Column) -> Column:
    """Maximal runs of Unicode letters or digits, in order."""
    return F.regexp_extract_all(col, F.lit(WORD_PATTERN), 0)


def has_any_word(word_array: Column, candidates: Sequence[str]) -> Column:
    return F.arrays_overlap(word_array, F.array(*[F.lit(w) for w in candidates]))


def first_district_in(text: Column, districts: Sequence[str] = DISTRICTS) -> Column:
    """The first district of the list, in list order, occurring in ``text`` as a case-sensitive substring."""
    return F.coalesce(*[F.when(text.contains(d), F.lit(d)) for d in districts], F.lit(None).cast("string"))


def classify_species(text: Column, rules=SPECIES_RULES, default: str = UNKNOWN_SPECIES) -> Column:
    """Species label from the first rule whose substring occurs in the lowercased text."""
    low = F.lower(F.coalesce(text, F.lit("")))
    expr = F.lit(default)
    for needles, label in reversed(rules):
        hit = None
        for needle in needles:
            cond = low.contains(needle)
            hit = cond if hit is None else (hit | cond)
        expr = F.when(hit, F.lit(label)).otherwise(expr)
    return expr


def taxon_label(species: Column) -> Column:
    """Media-miner species label of a tracked taxon's scientific name (NULL for others)."""
    pairs = [F.lit(x) for kv in TAXON_LABELS.items() for x in kv]
    return F.try_element_at(F.create_map(*pairs), species)
