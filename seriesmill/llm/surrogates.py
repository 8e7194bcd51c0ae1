"""Personal data in texts and keyed replacements of the same kind and format."""

from __future__ import annotations

import hashlib
import re
from itertools import count

LATIN, CYRILLIC = ("abcdefghijklmnopqrstuvwxyz", "абвгдежзиклмнопрстуфхцчшэюя")
VOWELS = {LATIN: "aeiou", CYRILLIC: "аеиоу"}
#: Forms of address with the gender they tell.
TITLES = {"Mr": "m", "Herr": "m", "Herrn": "m", "Monsieur": "m", "Señor": "m", "Sr": "m", "Господин": "m",
          "господин": "m", "Mrs": "f", "Ms": "f", "Miss": "f", "Frau": "f", "Madame": "f", "Mme": "f", "Señora": "f",
          "Sra": "f", "Госпожа": "f", "госпожа": "f", "Dr": "n", "Prof": "n"}
#: Endings of made-up given names and surnames by script and gender.
ENDINGS = {(LATIN, "m"): "on", (LATIN, "f"): "ia", (LATIN, "n"): "el", (LATIN, "s"): "er",
           (CYRILLIC, "m"): "ий", (CYRILLIC, "f"): "ия", (CYRILLIC, "n"): "ан", (CYRILLIC, "s"): "енко"}

CAPITAL = r"[^\W\d_a-zа-я]"
NAME = rf"{CAPITAL}(?:(?:['’-](?={CAPITAL}))?[^\W\d_])+"
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)*\.[A-Za-z]{2,}",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "phone": r"(?<!\w)\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)"
             r"|(?<![\w-])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\d-])",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "card": r"(?<!\w)(?<!\D-)\d(?:[ -]?\d){12,18}(?![\w-])",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "access_key": r"\bAKIA[0-9A-Z]{16}\b",
    "secret": r"(?i:(?:password|passwd|pwd|token|secret|api_?key)\b[\"']?\s*[=:]\s*[\"']?)(?P<secret_value>[^\s\"',;]{6,})",
    "person": rf"\b(?P<title>{'|'.join(TITLES)})\b\.? (?P<names>{NAME}(?: {NAME})*)",
}
ENTITY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
#: A text without a match has no entity; written for Spark, where \d would only match the digits 0 to 9.
SUSPECT = (rf"@|\p{{Nd}}(?:[-. ()]{{0,2}}\p{{Nd}}){{3}}|AKIA|(?i:passw|pwd|token|secret|api_?key)"
           rf"|\b(?:{'|'.join(TITLES)})\b")


def luhn_digit(digits: str) -> str:
    """The check digit that completes a card number."""
    doubled = sum(int(d) * 2 - 9 * (int(d) > 4) if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits)))
    return str(-doubled % 10)


def card_end(text: str, start: int, end: int) -> int | None:
    """Where the longest card number from ``start`` on ends, after a whole group of digits; None if there is none."""
    for stop in [end, *(at for at in range(end - 1, start, -1) if text[at] in " -")]:
        digits = re.sub(r"\D", "", text[start:stop])
        if len(digits) >= 13 and int(luhn_digit(digits[:-1])) == int(digits[-1]):
            return stop
    return None


def find_entities(text: str) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, value) of each entity in order; names found once are found again without their title."""
    found, names, at = [], {}, 0
    while match := ENTITY.search(text, at):
        at = match.end()
        kind = match.lastgroup if match.lastgroup in PATTERNS else next(k for k in PATTERNS if match[k])
        if kind == "card":
            end = card_end(text, *match.span())
            if end is None:  # a card number may still begin at the next group of digits
                at = match.start() + re.match(r"\d+[ -]?", match[0]).end()
            else:
                at = end
                found.append((match.start(), end, kind, text[match.start():end]))
            continue
        if kind == "person":
            *given, last = match["names"].split(" ")
            names.update(dict.fromkeys(given, "name_" + TITLES[match["title"]]))
            names[last] = "name_s"
            continue
        group = "secret_value" if kind == "secret" else 0
        found.append((*match.span(group), kind, match[group]))
    if names:
        taken = {i for start, end, _, _ in found for i in range(start, end)}
        again = re.compile(rf"\b(?:{'|'.join(map(re.escape, sorted(names, key=len, reverse=True)))})\b")
        found += [(*m.span(), names[m[0]], m[0]) for m in again.finditer(text) if m.start() not in taken]
    return sorted(found)


def surrogate(kind: str, value: str, attempt: int, key: bytes) -> str:
    """A replacement that looks like ``value``; the same key, value and attempt always give the same.

    Letters stay letters of their case and script, digits stay digits, and marks
    stay. Later attempts also lengthen it, or draw from all addresses, so there is always another.
    """
    blocks = (hashlib.blake2b(f"{kind}\0{value}\0{attempt}\0{i}".encode(), key=key).digest() for i in count())
    stream = (byte for block in blocks for byte in block)

    def pick(choices: str) -> str:
        return choices[(next(stream) << 8 | next(stream)) % len(choices)]

    def like(part: str) -> str:
        only_hex = re.fullmatch(r"[0-9a-f]+", part) is not None
        return "".join(
            pick("0123456789") if c.isdecimal() else c if not c.isalpha() else
            pick("abcdef") if only_hex else
            (str.upper if c.isupper() else str)(pick(CYRILLIC if "Ѐ" <= c <= "ӿ" else LATIN)) for c in part)

    if kind.startswith("name_"):
        script = CYRILLIC if "Ѐ" <= value[0] <= "ӿ" else LATIN
        consonants = "".join(c for c in script if c not in VOWELS[script] + "эюя")
        body = "".join(pick(consonants) + pick(VOWELS[script]) for _ in range(2 + attempt // 2)) + pick(consonants)
        return (body + ENDINGS[script, kind[-1]]).capitalize()
    if kind == "ip":
        bounds = {1: (1, 9), 2: (10, 99), 3: (100, 254)}
        return ".".join(str(low + (next(stream) << 8 | next(stream)) % (high - low + 1))
                        for low, high in (bounds[min(len(part) + attempt // 4, 3)] for part in value.split(".")))
    if kind == "card":
        changed = value[0] + like(value[1:-1]) + like("0" * (attempt // 4))
        return changed + luhn_digit(re.sub(r"\D", "", changed))
    if kind == "email":
        name, _, domain = value.partition("@")
        host, _, top = domain.rpartition(".")
        return f"{like(name)}{like('0' * (attempt // 4))}@{like(host)}.{top}"
    kept = {"access_key": 4, "iban": 2}.get(kind, re.match(r"\+?\d*", value).end() if value[0] == "+" else 0)
    return value[:kept] + like(value[kept:]) + like("0" * (attempt // 4))
