"""Generate and validate card numbers, IBANs, EANs and ISBNs, including their check digits."""

from collections.abc import Callable

from rowmint.functions.cell import CellContext
from rowmint.functions.sql import literal

# Lookup table for the Luhn algorithm: the digit sum of each doubled digit.
_LUHN_DOUBLED_DIGITS = literal([sum(divmod(2 * digit, 10)) for digit in range(10)])

# A digit's contribution to each checksum. `place` is its position from the right, with the check digit at 0.
_LUHN_TERM = "IF({place} % 2 = 1, " + _LUHN_DOUBLED_DIGITS + "[{digit}], {digit})"
_EAN_TERM = "(1 + {place} % 2 * 2) * {digit}"
_ISBN10_TERM = "({place} + 1) * {digit}"

# No card network or country uses these prefixes, so synthetic numbers cannot match a real account.
_CARD_PREFIX = 99
_IBAN_COUNTRY = "ZZ"
# EAN prefixes reserved for in-store use and for books.
_EAN_IN_STORE_PREFIX = 2
_ISBN_PREFIX = 978


def _weighted_sum(payload: str, num_digits: int, term_template: str) -> str:
    terms = (
        term_template.format(place=i + 1, digit=f"({payload} DIV {10**i} % 10)")
        for i in range(num_digits)
    )
    return f"({' + '.join(terms)})"


def _make_mod10_builder(
    prefix: int, length: int, term_template: str
) -> Callable[[CellContext], str]:
    range_size = 10 ** (length - 1 - len(str(prefix)))

    def build(cell: CellContext) -> str:
        payload = cell.projection.let(
            f"{prefix * range_size} + {cell.below(0, range_size)}"
        )
        return f"string({payload} * 10 + pmod(-{_weighted_sum(payload, length - 1, term_template)}, 10))"

    return build


def _build_isbn10(cell: CellContext) -> str:
    payload = cell.projection.let(cell.below(0, 10**9))
    check_digit = f"{literal(list('0123456789X'))}[pmod(-{_weighted_sum(payload, 9, _ISBN10_TERM)}, 11)]"
    return f"concat(lpad(string({payload}), 9, '0'), {check_digit})"


def _build_iban(cell: CellContext) -> str:
    account_number = cell.projection.let(
        f"{cell.below(0, 10**9)} * {10**9} + {cell.below(1, 10**9)}"
    )
    country_digits = "".join(str(int(letter, 36)) for letter in _IBAN_COUNTRY)
    check_digits = f"98 - ({account_number} % 97 * {10**6} + {country_digits}00) % 97"
    return f"concat('{_IBAN_COUNTRY}', lpad(string({check_digits}), 2, '0'), lpad(string({account_number}), 18, '0'))"


BUILDERS = {
    "credit_card_number": _make_mod10_builder(_CARD_PREFIX, 16, _LUHN_TERM),
    "ean8": _make_mod10_builder(_EAN_IN_STORE_PREFIX, 8, _EAN_TERM),
    "ean13": _make_mod10_builder(_EAN_IN_STORE_PREFIX, 13, _EAN_TERM),
    "isbn13": _make_mod10_builder(_ISBN_PREFIX, 13, _EAN_TERM),
    "isbn10": _build_isbn10,
    "iban": _build_iban,
}


def _make_checksum_validator(term_template: str, modulus: int) -> Callable[[str], str]:
    term_expr = term_template.format(
        place="place", digit="IF(sign = 'X', 10, ascii(sign) - 48)"
    )

    def validate(code: str) -> str:
        terms_expr = (
            f"transform(split(reverse({code}), ''), (sign, place) -> {term_expr})"
        )
        return f"(aggregate({terms_expr}, 0, (total, term) -> total + term) % {modulus} = 0)"

    return validate


def _is_valid_iban(code: str) -> str:
    rearranged_chars = f"split(concat(substring({code}, 5), left({code}, 4)), '')"
    mod97_step = "IF(sign < 'A', rest * 10 + ascii(sign) - 48, rest * 100 + ascii(sign) - 55) % 97"
    return f"(aggregate({rearranged_chars}, 0, (rest, sign) -> {mod97_step}) = 1)"


# Each validator builds a SQL predicate that verifies the check digits of a well-formed code without hyphens.
CHECK_DIGIT_VALIDATORS = {
    "credit_card_number": _make_checksum_validator(_LUHN_TERM, 10),
    "ean8": _make_checksum_validator(_EAN_TERM, 10),
    "ean13": _make_checksum_validator(_EAN_TERM, 10),
    "isbn13": _make_checksum_validator(_EAN_TERM, 10),
    "isbn10": _make_checksum_validator(_ISBN10_TERM, 11),
    "iban": _is_valid_iban,
}
