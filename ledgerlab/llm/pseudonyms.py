"""Format-preserving pseudonyms for personal data in texts.

Every validated value (payment card, phone, social security number, IPv4
address, date, e-mail address, credential) is replaced by another value of the
same format.  Replacements come from a keyed Feistel permutation of the
format's own domain, so

* equal values get equal pseudonyms in every document and stay linked;
* different values of a format never share one (day-first and month-first
  dates are two formats);
* a card still passes its checksum, a date is still a date.

The key is the only secret: whoever holds it can invert the permutation.
Everything is SQL expressions over one row, so the job needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlab.llm.expressions import let

ROUNDS = 10

# Formats, each tried only where no word, number or path is already under way.
# A domain name has at most 127 parts; without a bound, longer ones exhaust the stack.
EMAIL = r"[\p{L}0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++){1,126}+"
ACCESS_KEY = r"AKIA[0-9A-Z]{16}(?!\w)"
SECRET_NAME = r"(?:token|secret|password|passwd|api_?key)[ ]?[=:][ ]?[\"']?"
SECRET = SECRET_NAME + r"[A-Za-z0-9]{12,}"
IPV4 = r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d)"
DATE_ISO = r"(?:19|20)\d\d-[01]\d-[0-3]\d(?:(?=[Tt]\d\d)|(?![\w-]))"
DATE_YEAR_FIRST = r"(?:19|20)\d\d/[01]?\d/[0-3]?\d(?![\w/])"
DATE_SLASH = r"[0-3]?\d/[0-3]?\d/(?:19|20)\d\d(?![\w/])"
DATE_DOT = r"[0-3]?\d\.[01]?\d\.(?:19|20)\d\d(?!\w)"
SSN = r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])"
CARD = r"\d(?:[ -]?\d){12,18}(?!\w)"
# Phone numbers in the shapes they are written in; other lists of numbers are none.
PHONE = "(?:" + "|".join((
    r"\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}",  # +1 (625) 555-7196
    r"(?:1[ .-])?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-]?)[2-9]\d\d[ .-]?\d{4}",  # 625-555-7196
    r"(?:\+33[ .-]?(?:\(0\)[ .-]?)?|0)[1-9](?:[ .-]?\d\d){4}",  # 06 12 34 56 78
    r"(?:\+34[ .-]?)?[679]\d\d(?:(?:[ -]\d{3}){2}|(?:[ -]\d\d){3})",  # 612 345 678
    r"\(?0[1-9]\d{1,3}\)?[ /-]\d{3,4}[ -]?\d{3,5}",  # 020 7946 0958
    r"\+\d(?:[ .()-]{0,2}\d){7,14}")) + r")(?!\w)"  # any other number with a country code
# Country calling codes have one, two or three digits.
COUNTRY = (r"^(?:\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
           r"|1(?=[ .-]))")

# Tried in this order at each position of a text.
CANDIDATE = r"(?<![\w.%+/-])(?:" + "|".join(
    (EMAIL, ACCESS_KEY, SECRET, IPV4, DATE_ISO, DATE_YEAR_FIRST, DATE_SLASH, DATE_DOT, SSN, CARD, PHONE)) + ")"

# Digit groups with single spaces or hyphens between them, 13 digits or more: a card and its neighbours.
DIGIT_GROUPS = r"(?<![\w.%+/-])(?=\d(?:[ -]?\d){12})\d++(?![\w@])(?:[ -]\d++(?![\w@]))*+"
# A card inside them: groups of four digits or more, the last of any length.
CARD_GROUPS = r"^[ -]?(?:\d{4,}[ -])*\d+$"
# Where several lengths pass the checksum, the first of these is taken.
CARD_LENGTHS = (16, 15, 19, 18, 17, 14, 13)

# 270 * 271 days from 1900-01-01 (to 2100-05-02): the domain of dates.
FIRST_DAY, DAYS_HIGH, DAYS_LOW = "1900-01-01", 270, 271


def keyed_number(key: str, *parts: Column) -> Column:
    """A keyed 60-bit pseudo-random number of the given parts."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), *(p.cast("string") for p in parts)), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def permute_pair(high: Column, low: Column, n_high: Column, n_low: Column, key: str, tweak: str) -> Column:
    """Keyed permutation of the pairs ``[0, n_high) x [0, n_low)`` as ``struct(high, low)``.

    An alternating Feistel network with modular addition: any product domain
    is permuted exactly, without leaving it.
    """
    start = F.struct(high.cast("long").alias("high"), low.cast("long").alias("low"),
                     n_high.cast("long").alias("n_high"), n_low.cast("long").alias("n_low"))

    def step(s: Column, i: Column) -> Column:
        new_high = (s["high"] + keyed_number(key, F.lit(tweak), i, s["low"]) % s["n_high"]) % s["n_high"]
        new_low = (s["low"] + keyed_number(key, F.lit(tweak), i, s["high"]) % s["n_low"]) % s["n_low"]
        return F.struct(F.when(i % 2 == 0, new_high).otherwise(s["high"]).alias("high"),
                        F.when(i % 2 == 1, new_low).otherwise(s["low"]).alias("low"),
                        s["n_high"].alias("n_high"), s["n_low"].alias("n_low"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step)


def permute_digits(digits: Column, key: str, tweak: str) -> Column:
    """Permute a string of 2 to 18 digits among all strings of its length."""
    half = F.floor(F.length(digits) / 2).cast("int")

    def joined(d: Column) -> Column:
        low_length = F.length(d) - half_of(d)
        pair = permute_pair(F.substr(d, F.lit(1), half_of(d)), F.substr(d, half_of(d) + 1),
                            F.pow(F.lit(10), half_of(d)), F.pow(F.lit(10), low_length), key,
                            tweak)
        return let(pair, lambda p: F.concat(F.lpad(p["high"].cast("string"), half_of(d), "0"),
                                            F.lpad(p["low"].cast("string"), low_length, "0")))

    def half_of(d: Column) -> Column:
        return F.floor(F.length(d) / 2).cast("int")

    return F.when(half < 1, digits).otherwise(let(digits, joined))


def permute_text(value: Column, key: str, tweak: str) -> Column:
    """Permute letters among letters and digits among digits, case and other characters kept.

    A Feistel network over the two halves of the string: each round shifts
    every character of one half within its class by a keyed amount that
    depends on the other half.  Purely hexadecimal values stay hexadecimal.
    """
    letters = F.when(value.rlike("^[0-9a-f]+$"), 6).otherwise(26)

    def shifted(part: Column, other: Column, i: Column, size: Column) -> Column:
        def one(c: Column, j: Column) -> Column:
            move = keyed_number(key, F.lit(tweak), i, j, other)
            code = F.ascii(c)
            return (F.when(c.between("0", "9"), F.chr(48 + (code - 48 + move) % 10))
                    .when(c.between("a", "z"), F.chr(97 + (code - 97 + move) % size))
                    .when(c.between("A", "Z"), F.chr(65 + (code - 65 + move) % 26))
                    .otherwise(c))

        return F.array_join(F.transform(F.split(part, ""), one), "")

    def step(s: Column, i: Column) -> Column:
        half = F.ceil(F.length(s["value"]) / 2).cast("int")
        left, right = F.substr(s["value"], F.lit(1), half), F.substr(s["value"], half + 1)
        return F.struct(F.when(i % 2 == 0, F.concat(shifted(left, right, i, s["size"]), right))
                        .otherwise(F.concat(left, shifted(right, left, i, s["size"]))).alias("value"),
                        s["size"].alias("size"))

    start = F.struct(value.alias("value"), letters.alias("size"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step, lambda s: s["value"])


def refill(pattern: Column, digits: Column) -> Column:
    """``pattern`` with its digits replaced, in order, by those of ``digits``."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("next"))

    def step(s: Column, c: Column) -> Column:
        is_digit = c.between("0", "9")
        return F.struct(F.concat(s["out"], F.when(is_digit, F.substr(digits, s["next"], F.lit(1))).otherwise(c))
                        .alias("out"),
                        (s["next"] + is_digit.cast("int")).alias("next"))

    return F.aggregate(F.split(pattern, ""), start, step, lambda s: s["out"])


def luhn_sum(digits: Column) -> Column:
    """Luhn sum of a digit string, the last digit counted once."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(
        i % 2 == 1, c.cast("int") * 2 - F.when(c >= "5", 9).otherwise(0)).otherwise(c.cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda a, x: a + x)


def is_card(digits: Column) -> Column:
    """Whether a digit string passes the checksum of cards."""
    return (luhn_sum(digits) % 10 == 0) & ~digits.rlike("^0+$")


def mark_cards(groups: Column, marker: Column) -> Column:
    """``struct(marked, cards)`` of digit groups: each card replaced by ``marker``, and the cards in order.

    A card may start and end at any group, so a security code, an expiry date
    or an order number beside it does not hide it.
    """
    parts = F.regexp_extract_all(groups, F.lit(r"[ -]?\d+"), F.lit(0))

    def card_size(p: Column, i: Column) -> Column:
        """How many groups from the ``i``-th on form a card; null for none."""
        def reading(k: Column) -> Column:
            return let(F.array_join(F.slice(p, i, k), ""), lambda r: let(
                F.regexp_replace(r, "[ -]", ""), lambda d: F.when(
                    r.rlike(CARD_GROUPS) & F.length(d).between(13, 19), F.when(is_card(d), F.struct(
                        F.array_position(F.array(*map(F.lit, CARD_LENGTHS)), F.length(d)).alias("rank"),
                        k.alias("size"))))))

        sizes = F.sequence(F.lit(1), F.least(F.lit(5), F.size(p) - i + 1))
        return F.array_min(F.transform(sizes, reading))["size"]

    def walk(p: Column) -> Column:
        start = F.struct(F.lit("").alias("marked"), F.array().cast("array<string>").alias("cards"),
                         F.lit(1).alias("next"))

        def step(s: Column, i: Column) -> Column:
            part = F.get(p, i - 1)
            passed = F.struct(F.concat(s["marked"], part).alias("marked"), s["cards"].alias("cards"),
                              (i + 1).alias("next"))

            def taken(size: Column) -> Column:
                card = F.array_join(F.slice(p, i, size), "")
                return F.when(size.isNull(), passed).otherwise(F.struct(
                    F.concat(s["marked"], F.regexp_extract(part, "^[ -]?", 0), marker).alias("marked"),
                    F.concat(s["cards"], F.array(F.regexp_replace(card, "^[ -]", ""))).alias("cards"),
                    (i + size).alias("next")))

            return F.when(i < s["next"], s).otherwise(let(card_size(p, i), taken))

        return F.aggregate(F.sequence(F.lit(1), F.size(p)), start, step)

    return let(parts, walk)


def _card(value: Column, key: str) -> Column:
    """First digit kept, the rest permuted, check digit renewed; other numbers unchanged."""
    def renewed(d: Column) -> Column:
        middle = permute_digits(F.substr(d, F.lit(2), F.length(d) - 2), key, "card")
        return let(F.concat(F.substr(d, F.lit(1), F.lit(1)), middle), lambda body: F.concat(
            body, ((10 - luhn_sum(F.concat(body, F.lit("0"))) % 10) % 10).cast("string")))

    return let(F.regexp_replace(value, "[^0-9]", ""), lambda d: F.when(
        is_card(d), refill(value, renewed(d))).otherwise(value))


def _phone(value: Column, key: str) -> Column:
    """Country code, leading zeros and the first digit after them kept, the other digits permuted.

    So a number has one pseudonym, written with its country code or without.
    """
    def renewed(rest: Column) -> Column:
        def permuted(d: Column) -> Column:
            kept = F.regexp_extract(d, "^0*.", 0)
            return F.when(F.length(d) - F.length(kept) >= 5, refill(rest, F.concat(
                kept, permute_digits(F.substr(d, F.length(kept) + 1), key, "phone")))).otherwise(rest)

        return let(F.regexp_replace(rest, "[^0-9]", ""), permuted)

    return let(F.regexp_extract(value, COUNTRY, 0), lambda c: F.concat(
        c, let(F.substr(value, F.length(c) + 1), renewed)))


def _ssn(value: Column, key: str) -> Column:
    """Area, group and serial permuted among the valid ones (no 000, 666 or 9xx area)."""
    area = F.substring(value, 1, 3).cast("int")
    high = (area - 1 - (area > 666).cast("int")) * 99 + F.substring(value, 5, 2).cast("int") - 1
    pair = permute_pair(high, F.substring(value, 8, 4).cast("int") - 1, F.lit(898 * 99), F.lit(9999), key, "ssn")

    def printed(p: Column) -> Column:
        index = F.floor(p["high"] / 99) + 1
        return F.concat_ws("-", F.lpad((index + (index >= 666).cast("int")).cast("string"), 3, "0"),
                           F.lpad((p["high"] % 99 + 1).cast("string"), 2, "0"),
                           F.lpad((p["low"] + 1).cast("string"), 4, "0"))

    return let(pair, printed)


def _ipv4(value: Column, key: str) -> Column:
    def permuted(o: Column) -> Column:
        pair = permute_pair(o[0].cast("int") * 256 + o[1].cast("int"), o[2].cast("int") * 256 + o[3].cast("int"),
                            F.lit(65536), F.lit(65536), key, "ipv4")
        return let(pair, lambda p: F.concat_ws(".", *(F.floor(x).cast("string") for x in (
            p["high"] / 256, p["high"] % 256, p["low"] / 256, p["low"] % 256))))

    return let(F.split(value, r"\."), permuted)


def _date(value: Column, key: str, pattern: str) -> Column:
    """A valid date permuted among the days of 1900-01-01 to 2100-05-02; others unchanged."""
    first = F.lit(FIRST_DAY).cast("date")

    def moved(day: Column) -> Column:
        n = F.datediff(day, first)
        pair = permute_pair(F.floor(n / DAYS_LOW), n % DAYS_LOW, F.lit(DAYS_HIGH), F.lit(DAYS_LOW), key, "date")
        return let(pair, lambda p: F.date_format(
            F.date_add(first, (p["high"] * DAYS_LOW + p["low"]).cast("int")), pattern))

    parsed = F.try_to_timestamp(value, F.lit(pattern.replace("MM", "M").replace("dd", "d"))).cast("date")
    return let(parsed, lambda day: F.when(
        day.isNotNull() & F.datediff(day, first).between(0, DAYS_HIGH * DAYS_LOW - 1), moved(day)).otherwise(value))


def _slash_date(value: Column, key: str) -> Column:
    """Month first where that gives a month, so 05/03/2020 is the 3rd of May; day first otherwise (25/03/2020)."""
    first = F.substring_index(value, "/", 1).cast("int")
    return F.when(first <= 12, _date(value, key, "MM/dd/yyyy")).otherwise(_date(value, key, "dd/MM/yyyy"))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one candidate value; a value that fails its format's check is returned unchanged."""
    at = F.instr(value, "@")
    return (F.when(at > 0, F.concat(permute_text(F.substr(value, F.lit(1), at - 1), key, "email"),
                                    F.substr(value, at)))
            .when(value.rlike("^" + ACCESS_KEY), F.concat(F.lit("AKIA"),
                                                          permute_text(F.substr(value, F.lit(5)), key, "credential")))
            .when(value.rlike("^" + IPV4 + "$"), _ipv4(value, key))
            .when(value.rlike("^" + DATE_ISO + "$"), _date(value, key, "yyyy-MM-dd"))
            .when(value.rlike("^" + DATE_YEAR_FIRST + "$"), _date(value, key, "yyyy/MM/dd"))
            .when(value.rlike("^" + DATE_SLASH + "$"), _slash_date(value, key))
            .when(value.rlike("^" + DATE_DOT + "$"), _date(value, key, "dd.MM.yyyy"))
            .when(value.rlike("^" + SSN + "$"), _ssn(value, key))
            .when(value.rlike("^" + CARD + "$"), _card(value, key))
            .when(value.rlike(r"^[+(\d][\d .()/-]*$"), _phone(value, key))
            .when(value.rlike("^" + SECRET), let(F.regexp_extract(value, SECRET_NAME, 0), lambda name: F.concat(
                name, permute_text(F.substr(value, F.length(name) + 1), key, "credential"))))
            .otherwise(value))


def _replaced(value: Column, key: str) -> Column:
    """``struct(text, pseudonyms)`` of a text, each candidate replaced where it stands."""
    found = F.regexp_extract_all(value, F.lit(CANDIDATE), F.lit(0))
    pairs = F.transform(found, lambda m: F.struct(m.alias("old"), pseudonym(m, key).alias("new")))

    def woven(x: Column) -> Column:
        between = F.split(value, CANDIDATE, -1)
        return F.struct(
            F.array_join(F.transform(between, lambda piece, i: F.concat(
                piece, F.coalesce(F.get(x, i)["new"], F.lit("")))), "").alias("text"),
            F.transform(F.filter(x, lambda p: p["old"] != p["new"]), lambda p: p["new"]).alias("pseudonyms"))

    return let(pairs, woven)


def _replaced_around_cards(value: Column, key: str) -> Column:
    """Like ``_replaced``, with the cards among longer digit groups taken out first."""
    def marked(marker: Column) -> Column:
        runs = F.transform(F.regexp_extract_all(value, F.lit(DIGIT_GROUPS), F.lit(0)), lambda g: mark_cards(g, marker))

        def joined(r: Column) -> Column:
            text = F.array_join(F.transform(F.split(value, DIGIT_GROUPS, -1), lambda piece, i: F.concat(
                piece, F.coalesce(F.get(r, i)["marked"], F.lit("")))), "")
            cards = F.transform(F.flatten(F.transform(r, lambda x: x["cards"])), lambda c: _card(c, key))
            pieces = F.transform(F.split(text, marker, -1), lambda piece: _replaced(piece, key))
            return let(F.struct(pieces.alias("pieces"), cards.alias("cards")), woven)

        return let(runs, joined)

    def woven(x: Column) -> Column:
        return F.struct(
            F.array_join(F.transform(x["pieces"], lambda piece, i: F.concat(
                piece["text"], F.coalesce(F.get(x["cards"], i), F.lit("")))), "").alias("text"),
            F.flatten(F.transform(x["pieces"], lambda piece, i: F.concat(
                piece["pseudonyms"], F.filter(F.array(F.get(x["cards"], i)), lambda c: c.isNotNull()))))
            .alias("pseudonyms"))

    # No text holds its own digest.
    return let(F.concat(F.lit("<"), F.sha2(value, 256), F.lit(">")), marked)


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace the personal data in ``text`` and add ``pseudonyms``, the replacements in text order.

    A null text stays null with an empty list, like a text without personal
    data.  Candidates that fail their check (a 16-digit number with a wrong
    checksum, 2023-02-31) stay as they are and are not listed.  All other
    columns are kept; a column named ``pseudonyms`` is replaced.
    """
    value = F.col(text)
    # Every format holds one of these characters: one cheap scan passes over most texts.
    result = (F.when(value.rlike(DIGIT_GROUPS), _replaced_around_cards(value, key))
              .when(value.rlike("[0-9@=:]"), _replaced(value, key)))
    unchanged = F.struct(value.alias("text"), F.array().cast("array<string>").alias("pseudonyms"))
    done = docs.withColumn("pseudonyms", F.coalesce(result, unchanged))
    return done.withColumn(text, F.col("pseudonyms.text")).withColumn("pseudonyms", F.col("pseudonyms.pseudonyms"))
