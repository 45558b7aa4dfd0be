"""Normalization and fuzzy matching of place names."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps accented lowercase Latin letters to their base letters.
_BASE_LETTERS = {
    letter: base
    for letter in map(chr, range(0x00C0, 0x0250))
    if letter.islower() and (base := unicodedata.normalize("NFD", letter)[0]) != letter
}


def normalize_place_name(name: Column) -> Column:
    """Lowercase a place name, collapse whitespace and strip any suffix after a comma, such as the state."""
    without_suffix = F.regexp_replace(name, r"(?s)(?<=[^,\s\p{Z}])[\s\p{Z}]*+,.*", "")
    return F.lower(F.trim(F.regexp_replace(without_suffix, r"[\s\p{Z}]++", " ")))


def name_match_key(normalized_name: Column) -> Column:
    """Reduce a normalized name to unaccented letters and digits. Handles composed and decomposed Unicode."""
    unaccented = F.translate(
        normalized_name, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return F.regexp_replace(unaccented, r"[^\p{L}\p{N}]", "")


def deletion_hashes(key: Column) -> Column:
    """Hash the key and each of its single-character deletions. Keys within edit distance 1 share a hash."""

    def hash_deletion(index: Column) -> Column:
        return F.xxhash64(F.concat(F.left(key, index), F.substr(key, index + 2)))

    return F.array_distinct(
        F.transform(F.sequence(F.lit(0), F.length(key)), hash_deletion)
    )
