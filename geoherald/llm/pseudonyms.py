"""Replace PII with format-preserving pseudonyms, using only built-in functions and no shuffle.

A value that passes validation for its PII type is encoded as a sequence of mixed-radix digits. A
keyed Feistel network permutes these sequences (after Bellare, Rogaway and Spies, "The FFX mode of
operation", 2010), and the result is written back between the original separators. Equal values therefore
get equal pseudonyms across documents and formats, different values never collide, and every
pseudonym is itself a valid value of the same length.

Every candidate start position is validated independently, and valid matches are then selected from left
to right, so a false positive that fails validation never hides a real value that it overlaps.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_min,
    array_prepend,
    char,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    expr,
    format_string,
    get,
    left,
    lit,
    lpad,
    overlay,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    when,
    zip_with,
)

from geoherald.llm.frames import let, unnest_columns, nest_columns

_FEISTEL_ROUNDS = 10
_FIRST_YEAR, _YEARS = 1900, 200
# Each cycle-walking step yields a valid date with probability over 0.96, so fewer than 1 in 10^22 dates need more steps.
_CYCLE_WALK_STEPS = 16
# Supported date formats: the pattern, and the positions of the year, month and day.
_DATE_LAYOUTS = (
    (r"^\d{4}([/-])\d+\1\d+$", (0, 1, 2)),
    (r"^\d+\.\d+\.\d{4}$", (2, 1, 0)),
    (r"^\d+/\d+/\d{4}$", (2, 0, 1)),
    (r"^\d+/\d+/\d{4}$", (2, 1, 0)),
)
# Country codes in the IBAN registry, keyed by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
# International calling codes: one-digit codes, two-digit codes, and all others, which have three digits.
_CALLING_CODE = (
    r"(?>1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d)"
)
# Calling codes whose national numbers have a standard length, keyed by that length.
_NATIONAL_DIGITS = {
    8: "45 47 65 852",
    9: "27 31 33 34 41 48 61 351 420 421",
    10: "1 7 30 44 52 90 91",
}
# Upper bounds on the length difference between non-email values, and on the number of words in any value.
_LOOKAHEAD_CHARS, _MOST_WORDS_IN_A_VALUE = 48, 330


@dataclass(frozen=True)
class FeistelCipher:
    """A keyed permutation; ``direction`` -1 is its inverse."""

    key_digest: str
    direction: int

    def permute(self, digits: Column, radices: Column, tweak: str) -> Column:
        """Apply the Feistel rounds, each of which shifts alternate digits by a keyed hash of the remaining ones."""

        def apply_round(state: Column, number: Column) -> Column:
            def shift_digit(seed: Column, digit: Column, position: Column) -> Column:
                offset = conv(
                    substring(sha2(concat_ws("|", seed, position), 256), 1, 15), 16, 10
                ).cast("long")
                shifted = pmod(digit + self.direction * offset, get(radices, position))
                return when((position + number) % 2 == 0, shifted).otherwise(digit)

            fixed_digits = F.filter(
                state, lambda _, position: (position + number) % 2 == 1
            ).cast("array<string>")
            message = concat_ws(
                "|", lit(self.key_digest), lit(tweak), size(state), number, fixed_digits
            )
            return let(
                sha2(message, 256),
                lambda seed: F.transform(state, lambda d, i: shift_digit(seed, d, i)),
            )

        return aggregate(
            lit(list(range(_FEISTEL_ROUNDS))[:: self.direction]),
            digits.cast("array<long>"),
            apply_round,
        )

    def permute_symbols(self, symbols: Column, tweak: str) -> Column:
        """Permute a string of digits and ASCII letters. Digits stay digits, and letters keep their case."""

        def base_code(code: Column) -> Column:
            return (
                when(code >= ord("a"), ord("a"))
                .when(code >= ord("A"), ord("A"))
                .otherwise(ord("0"))
            )

        def permute_codes(codes: Column) -> Column:
            digits = F.transform(codes, lambda code: code - base_code(code))
            radices = F.transform(
                codes, lambda code: when(code >= ord("A"), 26).otherwise(10)
            )
            permuted = let(
                radices,
                lambda bound_radices: self.permute(digits, bound_radices, tweak),
            )
            return array_join(
                zip_with(
                    codes, permuted, lambda code, digit: char(base_code(code) + digit)
                ),
                "",
            )

        return let(
            F.transform(split(symbols, ""), lambda symbol: F.ascii(symbol)),
            permute_codes,
        )


def _interleave(separators: Column, tokens: Column) -> Column:
    return array_join(
        zip_with(
            separators, tokens, lambda separator, token: concat_ws("", separator, token)
        ),
        "",
    )


def _transform_alphanumerics(
    value: Column, transform: Callable[[Column], Column]
) -> Column:
    """Apply ``transform`` to a value's digits and letters, preserving its separators. Nulls propagate."""
    transformed = let(regexp_replace(value, "[^0-9A-Za-z]", ""), transform)
    return let(
        transformed,
        lambda s: when(
            s.isNotNull(), _interleave(split(value, "[0-9A-Za-z]"), split(s, ""))
        ),
    )


def _permute_between(
    cipher: FeistelCipher,
    symbols: Column,
    prefix_len: Column,
    suffix_len: Column,
    tweak: str,
) -> Column:
    """Permute all but the first ``prefix_len`` and the last ``suffix_len`` symbols."""
    middle = cipher.permute_symbols(
        substring(symbols, prefix_len + 1, F.length(symbols) - prefix_len - suffix_len),
        tweak,
    )
    return concat(left(symbols, prefix_len), middle, right(symbols, suffix_len))


def _with_luhn_digit(number: Column) -> Column:
    """Replace the last digit of ``number`` with the Luhn check digit of the preceding digits."""

    def append_check_digit(payload: Column) -> Column:
        digits = split(reverse(payload), "").cast("array<int>")
        weighted = F.transform(
            digits,
            lambda d, i: when(i % 2 == 1, d).when(d < 5, 2 * d).otherwise(2 * d - 9),
        )
        return concat(
            payload,
            pmod(aggregate(weighted, lit(0), lambda acc, d: acc - d), 10).cast(
                "string"
            ),
        )

    return let(regexp_replace(number, ".$", ""), append_check_digit)


def _pseudonymize_card(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a card number, preserving its network prefix, which must be 22 to 27 or 3 to 6."""

    def transform(number: Column) -> Column:
        prefix_len = F.length(regexp_extract(number, "^(2[2-7]|[3-6])", 1))
        permuted = _permute_between(cipher, number, prefix_len, lit(1), "card")
        return when(
            (prefix_len > 0) & (_with_luhn_digit(number) == number),
            _with_luhn_digit(permuted),
        )

    return _transform_alphanumerics(value, transform)


def _with_iban_check_digits(number: Column) -> Column:
    """Replace the third and fourth characters of an IBAN with its mod-97 check digits."""
    country = substring(number, 1, 2)
    account = substring(number, 5, 34)
    values = F.transform(
        split(concat(account, country, lit("00")), ""),
        lambda s: conv(s, 36, 10).cast("int"),
    )
    remainder = aggregate(
        values, lit(0), lambda acc, v: (acc * when(v < 10, 10).otherwise(100) + v) % 97
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def _pseudonymize_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an IBAN, preserving its country code."""

    def transform(number: Column) -> Column:
        permuted = _permute_between(cipher, number, lit(4), lit(0), "iban")
        return when(
            _with_iban_check_digits(number) == number,
            let(permuted, _with_iban_check_digits),
        )

    return _transform_alphanumerics(value, transform)


def _pseudonymize_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a phone number, preserving its calling code."""
    prefix_len = F.length(regexp_extract(value, rf"^\+({_CALLING_CODE})", 1))

    def transform(number: Column) -> Column:
        return when(
            F.length(number).between(8, 15),
            _permute_between(cipher, number, prefix_len, lit(0), "phone"),
        )

    return _transform_alphanumerics(value, transform)


def _pseudonymize_email(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an email address, preserving its top-level domain."""
    tld_len = F.length(substring_index(value, ".", -1))
    return _transform_alphanumerics(
        value,
        lambda symbols: _permute_between(cipher, symbols, lit(0), tld_len, "email"),
    )


def _pseudonymize_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an SSN. All parts must be non-zero, and the area number must be under 900 and not 666."""

    def format_ssn(digits: Column) -> Column:
        return format_string(
            "%03d-%02d-%04d",
            digits[0] + 1 + (digits[0] >= 665).cast("int"),
            digits[1] + 1,
            digits[2] + 1,
        )

    def transform(parts: Column) -> Column:
        area = parts[0]
        digits = array(area - 1 - (area > 666).cast("int"), parts[1] - 1, parts[2] - 1)
        is_valid = (array_min(parts) > 0) & (area < 900) & (area != 666)
        return when(
            is_valid,
            let(
                cipher.permute(digits, lit([898, 99, 9999]), "social_security"),
                format_ssn,
            ),
        )

    return let(split(value, "-").cast("array<int>"), transform)


def _pseudonymize_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""

    def select_by_length(
        octet: Column, one_digit: int, two_digits: int, three_digits: int
    ) -> Column:
        return (
            when(octet < 10, one_digit)
            .when(octet < 100, two_digits)
            .otherwise(three_digits)
        )

    def transform(octets: Column) -> Column:
        digits = F.transform(
            octets, lambda octet: octet - select_by_length(octet, 0, 10, 100)
        )
        radices = F.transform(
            octets, lambda octet: select_by_length(octet, 10, 90, 156)
        )
        permuted = cipher.permute(digits, radices, "ip_address")
        new_octets = zip_with(
            octets,
            permuted,
            lambda octet, digit: select_by_length(octet, 0, 10, 100) + digit,
        )
        return when(
            array_max(octets) < 256, array_join(new_octets.cast("array<string>"), ".")
        )

    return let(split(value, r"\.").cast("array<int>"), transform)


def _pseudonymize_date(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a date from 1900 to 2099. Ambiguous slash-separated dates are parsed month first.

    So that a pseudonym fits every format of its value and parses in the same field order, the month stays
    within 1-9 or 10-12, and the day within 1-9, 10-12 or 13-31. The permutation is repeated until it
    yields a valid date (cycle walking; Black and Rogaway, 2002).
    """

    def is_valid_date(date: Column) -> Column:
        in_year_range = date[0].between(_FIRST_YEAR, _FIRST_YEAR + _YEARS - 1)
        return (
            in_year_range
            & array_join(date.cast("array<string>"), "-").try_cast("date").isNotNull()
        )

    def permute_date(date: Column) -> Column:
        months = when(date[1] < 10, lit([1, 9])).otherwise(lit([10, 3]))
        days = (
            when(date[2] < 10, lit([1, 9]))
            .when(date[2] < 13, lit([10, 3]))
            .otherwise(lit([13, 19]))
        )
        starts, radices = (
            array(lit(years), months[n], days[n])
            for n, years in enumerate((_FIRST_YEAR, _YEARS))
        )
        permuted = cipher.permute(
            zip_with(date, starts, lambda part, start: part - start), radices, "date"
        )
        return zip_with(permuted, starts, lambda digit, start: digit + start)

    def cycle_walk(date: Column, step: Column) -> Column:
        return when((step > 0) & is_valid_date(date), date).otherwise(
            permute_date(date)
        )

    def transform(parts: Column) -> Column:
        def parse_date(pattern: str, positions: tuple[int, ...]) -> Column:
            date = when(
                value.rlike(pattern),
                array(*(parts[position] for position in positions)).cast("array<long>"),
            )
            return struct(
                date.alias("date"),
                lit([positions.index(position) for position in range(3)]).alias(
                    "order"
                ),
            )

        def format_date(parsed: Column, new_date: Column) -> Column:
            padded = zip_with(
                parsed.order,
                parts,
                lambda i, part: lpad(new_date[i].cast("string"), F.length(part), "0"),
            )
            return _interleave(split(value, r"\d+"), padded)

        def replace_date(parsed: Column) -> Column:
            permuted = aggregate(
                sequence(lit(0), lit(_CYCLE_WALK_STEPS - 1)), parsed.date, cycle_walk
            )
            return when(
                parsed.isNotNull(),
                let(permuted, lambda new_date: format_date(parsed, new_date)),
            )

        candidates = array(*(parse_date(*layout) for layout in _DATE_LAYOUTS))
        return let(
            get(F.filter(candidates, lambda parsed: is_valid_date(parsed.date)), 0),
            replace_date,
        )

    return let(split(value, r"\D"), transform)


@dataclass(frozen=True)
class PiiType:
    """A type of PII. ``pseudonym`` is applied to the match of each of ``patterns`` in turn, and returns null if invalid."""

    name: str
    patterns: tuple[str, ...]
    pseudonym: Callable[[Column, FeistelCipher], Column]


def _standalone_pattern(*patterns: str) -> str:
    """Build a regex that matches any of ``patterns``, except within a longer word or a decimal number."""
    return rf"(?<!\w)(?<!\d\.)(?:{'|'.join(patterns)})(?!\w|\.\d)"


def _alternation_pattern(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


_EMAIL_PATTERNS = (
    r"(?<![\w.%+-])[\w.%+-]{1,128}+@(?:[0-9A-Za-z][0-9A-Za-z-]{0,62}\.){1,8}[A-Za-z]{2,24}",
)
_IBAN_PATTERNS = (
    r"(?=[A-Z]{2}\d)"
    + _standalone_pattern(
        *(
            rf"{_alternation_pattern(codes)}\d\d(?: ?[0-9A-Z]){{{length - 4}}}"
            for length, codes in _IBAN_COUNTRIES.items()
        )
    ),
    _standalone_pattern(
        r"[A-Z]{2}\d\d[0-9A-Z]{11,30}",
        r"[A-Z]{2}\d\d(?: [0-9A-Z]{4}){3,7}(?: \d{1,3})?",
    ),
)
_CARD_PATTERNS = (
    _standalone_pattern(
        r"\d{13,19}", r"\d{4}(?:[ -]\d{4}){3}", r"\d{4}[ -]\d{6}[ -]\d{4,5}"
    ),
)
_DATE_PATTERNS = (
    _standalone_pattern(r"\d{4}[/-]\d\d[/-]\d\d", r"\d\d?[./]\d\d?[./]\d{4}"),
    r"(?<!\w)\d{4}-\d\d-\d\d(?=T\d)",
)
_PHONE_PATTERNS = (
    _standalone_pattern(r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"),
    r"(?=\+)"
    + _standalone_pattern(
        *(
            rf"\+{_alternation_pattern(codes)}(?:[ ().-]{{0,2}}\d){{{digits}}}"
            for digits, codes in _NATIONAL_DIGITS.items()
        ),
        rf"\+{_CALLING_CODE}(?:[ -]?\(\d{{1,4}}\))?(?:[ -]?\d){{6,12}}",
    ),
)
PII_TYPES = (
    PiiType("email", _EMAIL_PATTERNS, _pseudonymize_email),
    PiiType("iban", _IBAN_PATTERNS, _pseudonymize_iban),
    PiiType("card", _CARD_PATTERNS, _pseudonymize_card),
    PiiType(
        "social_security",
        (_standalone_pattern(r"\d{3}-\d\d-\d{4}"),),
        _pseudonymize_ssn,
    ),
    PiiType(
        "ip_address",
        (_standalone_pattern(r"(?:(?:0|[1-9]\d{0,2})\.){3}(?:0|[1-9]\d{0,2})"),),
        _pseudonymize_ip_address,
    ),
    PiiType("date", _DATE_PATTERNS, _pseudonymize_date),
    PiiType("phone", _PHONE_PATTERNS, _pseudonymize_phone),
)


def _first_valid_match(
    window: Column, pii_types: Sequence[PiiType], cipher: FeistelCipher
) -> Column:
    """Return the ``kind`` and ``pseudonym`` of the first valid match at the start of ``window``, or null."""

    def match_type(pii_type: PiiType) -> Column:
        def keep_first_valid(acc: Column, value: Column) -> Column:
            return coalesce(acc, when(value != "", pii_type.pseudonym(value, cipher)))

        def to_match(pseudonym: Column) -> Column:
            return when(
                pseudonym.isNotNull(),
                struct(lit(pii_type.name).alias("kind"), pseudonym.alias("pseudonym")),
            )

        values = array(
            *(
                regexp_extract(window, f"^(?:{pattern})", 0)
                for pattern in pii_type.patterns
            )
        )
        return let(
            aggregate(values, lit(None).cast("string"), keep_first_valid), to_match
        )

    return coalesce(*map(match_type, pii_types))


def _apply_replacements(segments: Column, matches: Column) -> Column:
    """Replace the match at the start of each segment, and return the joined ``text`` and the ``replaced`` PII types.

    A match can span the following segments, whose own matches are then ignored. To select matches from
    left to right in linear time, each segment is encoded as a marker "reach:position;", and a regular
    expression reads one marker and skips the next ``reach`` markers.
    """

    def build_marker(match: Column, position: Column) -> Column:
        def make_state(chars: Column, reach: Column) -> Column:
            return struct(chars.alias("chars"), reach.alias("reach"))

        def extend_span(acc: Column, segment: Column) -> Column:
            extended = make_state(acc.chars + F.length(segment), acc.reach + 1)
            return when(acc.chars < length, extended).otherwise(acc)

        length = coalesce(F.length(match.pseudonym), lit(1))
        span = aggregate(
            F.slice(segments, position + 1, length),
            make_state(lit(0), lit(-1)),
            extend_span,
        )
        return format_string("%d:%d;", span.reach, position)

    def replace_span(marker: Column) -> Column:
        match = matches[marker[1]]
        text = array_join(F.slice(segments, marker[1] + 1, marker[0] + 1), "")
        return struct(
            coalesce(overlay(text, match.pseudonym, 1), text).alias("text"),
            match.kind.alias("kind"),
        )

    def join_spans(spans: Column) -> Column:
        type_names = F.filter(spans.kind, lambda name: name.isNotNull())
        return struct(
            array_join(spans.text, "").alias("text"), type_names.alias("replaced")
        )

    skips = "|".join(
        rf"{reach}:(?:[^;]++;){{{reach + 1}}}"
        for reach in range(_MOST_WORDS_IN_A_VALUE)
    )
    selected = regexp_extract_all(
        array_join(F.transform(matches, build_marker), ""),
        lit(f"(?=([^;]+))(?:{skips})"),
        1,
    )
    return let(
        F.transform(
            selected,
            lambda marker: let(split(marker, ":").cast("array<int>"), replace_span),
        ),
        join_spans,
    )


def _replace_pii(
    docs: DataFrame, key: str, direction: int, pii_types: Sequence[PiiType]
) -> DataFrame:
    if not key or not pii_types:
        raise ValueError("Give a key and at least one kind of value.")
    cipher = FeistelCipher(sha256(key.encode()).hexdigest(), direction)
    text = col("text")
    # No value starts inside a word, so checking that first skips the alternation at most positions.
    pii_pattern = "|".join(
        pattern for pii_type in pii_types for pattern in pii_type.patterns
    )
    start_pattern = rf"(?<!\w)(?=((?:{pii_pattern})(?s:.{{0,{_LOOKAHEAD_CHARS}}})))"

    def rewrite_text(windows: Column) -> Column:
        # Prepend a space so that the first segment never starts with a match.
        segments = split(concat(lit(" "), text), start_pattern)
        matches = F.transform(
            array_prepend(windows, ""),
            lambda window: _first_valid_match(window, pii_types, cipher),
        )
        return when(
            size(windows) > 0,
            let(segments, lambda s: let(matches, lambda m: _apply_replacements(s, m))),
        )

    windows = when(
        text.rlike("[0-9@]"), regexp_extract_all(text, lit(start_pattern), 1)
    ).otherwise(array())
    nested = nest_columns(docs, let(windows, rewrite_text).alias("new"))
    new_text = expr("coalesce(substring(new.text, 2), row.text)")
    return unnest_columns(
        nested, text=new_text, replaced=expr("coalesce(new.replaced, array())")
    )


def pseudonymize(
    docs: DataFrame, key: str, pii_types: Sequence[PiiType] = PII_TYPES
) -> DataFrame:
    """Pseudonymize PII in ``text`` and add ``replaced``, the PII type of each replaced value in text order.

    Values that fail validation, such as a card number with a wrong check digit or 30 February, are unchanged.
    Anyone with ``key`` can :func:`depseudonymize` the values. Its digest is a literal in the query plan,
    so plans and event logs must be protected like the key.

    Text length is preserved at any size. Null and empty texts pass through unchanged, as do duplicate rows
    and all other columns, except that an existing ``replaced`` column is overwritten. Overlapping valid matches
    are resolved by leftmost position, then by order in ``pii_types``. Empty input returns no rows.
    """
    return _replace_pii(docs, key, 1, pii_types)


def depseudonymize(
    docs: DataFrame, key: str, pii_types: Sequence[PiiType] = PII_TYPES
) -> DataFrame:
    """Reverse :func:`pseudonymize`, with the same handling of edge cases.

    The round trip fails only where a pseudonym happens to form another valid value with the digits right before it.
    """
    return _replace_pii(docs, key, -1, pii_types)
