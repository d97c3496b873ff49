"""Normalisation of obfuscated spellings such as ``1D1ОT`` for lexicon matching."""

from __future__ import annotations

import re
import unicodedata

# Cyrillic and Greek homoglyphs of each Latin letter, in upper or lower case.
HOMOGLYPHS = {
    "a": "АаΑα",
    "b": "ВΒ",
    "c": "Сс",
    "d": "ԁ",
    "e": "ЕеΕε",
    "h": "НһΗ",
    "i": "ІіΙι",
    "j": "Јј",
    "k": "КкΚκ",
    "l": "ӏ",
    "m": "МмΜ",
    "n": "Νη",
    "o": "ОоΟο",
    "p": "РрΡρ",
    "s": "Ѕѕ",
    "t": "ТтΤτ",
    "u": "υ",
    "v": "ν",
    "x": "ХхΧχ",
    "y": "УуΥ",
    "z": "Ζ",
}
# Leetspeak digits and symbols, mapped to the letters they replace.
LEET_DIGITS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
}
LEET_SYMBOLS = {"!": "i", "$": "s", "@": "a", "|": "i"}

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_DIGIT_TO_LETTER = str.maketrans(LEET_DIGITS)
_SYMBOL_IN_WORD_PATTERN = re.compile(r"[!$@|](?=[^\W_])(?:(?<=\$)|(?<=[^\W_].))")
_DIGIT_PATTERN = re.compile(r"[0-9]")


class _LazySkeletonTable(dict):
    """A translation table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, code_point: int) -> str:
        char = chr(code_point)
        category = unicodedata.category(char)
        if category in ("Mn", "Me", "Cf"):
            folded = ""
        elif char.isalnum() or category == "Mc":
            # Map l to i, since 1 and | can represent either letter.
            folded = (
                _HOMOGLYPH_TO_LATIN.get(char, char)
                .casefold()
                .replace("l", "i")
                .replace("\u0307", "")
            )
        else:
            folded = " "
        self[code_point] = folded
        return folded


_SKELETON_TABLE = _LazySkeletonTable()


def folded_words(text: str) -> list[str]:
    """Split text into normalised words.

    Folds case and width, removes invisible characters and leftover combining marks, and maps
    homoglyphs to Latin. Leetspeak digits become letters in words that contain a letter, and symbols
    do so inside a word. Accents are preserved because they distinguish words in many languages.
    """
    text = _SYMBOL_IN_WORD_PATTERN.sub(
        lambda match: LEET_SYMBOLS[match[0]], unicodedata.normalize("NFKC", text)
    )
    words = text.translate(_SKELETON_TABLE).split()
    if not _DIGIT_PATTERN.search(text):
        return words
    return [
        w if w.isalpha() or w.isdigit() else w.translate(_DIGIT_TO_LETTER)
        for w in words
    ]
