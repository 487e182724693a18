"""SQL builders for UUIDs, digests, passwords, network addresses, colors and mask-based codes."""

import string
from collections.abc import Callable, Iterable, Mapping
from ipaddress import IPv4Network
from itertools import pairwise

from rowmint.functions.cell import CellContext
from rowmint.functions.draws import draw
from rowmint.functions.sql import concat, literal, lookup

DIGIT_PLACEHOLDER = {"#": string.digits}
LETTER_PLACEHOLDER = {"?": string.ascii_letters}
HEX_PLACEHOLDER = {"^": string.hexdigits[:16]}

PASSWORD_LENGTH = 10
PASSWORD_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "!@#$%^&*()_+",
)

# Private and special-purpose CIDR blocks (this host, shared address space, loopback, link-local, multicast, reserved).
PRIVATE_NETWORKS = ("10.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16")
SPECIAL_NETWORKS = (
    "0.0.0.0/8",
    "100.64.0.0/10",
    "127.0.0.0/8",
    "169.254.0.0/16",
    "224.0.0.0/3",
)


def uuid4_from_seed(seed: str) -> str:
    """Generate a version 4 UUID. It embeds all 64 bits of one draw, so different seeds never collide."""
    unique_bits = draw(seed, 0)
    extra_bits = draw(seed, 1)
    variant = f"(shiftrightunsigned({extra_bits}, 12) & 16383 | 32768)"
    groups = [
        _to_hex(unique_bits, 8, shift=32),
        _to_hex(unique_bits, 4, shift=16),
        concat(["'4'", _to_hex(extra_bits, 3)]),
        _to_hex(variant, 4),
        concat([_to_hex(unique_bits, 4), _to_hex(extra_bits, 8, shift=32)]),
    ]
    return f"lower(concat_ws('-', {', '.join(groups)}))"


def make_digest_builder(length: int) -> Callable[[CellContext], str]:
    """Create a builder that generates `length` hex digits. With 16 or more, different seeds never collide."""

    def build(cell: CellContext) -> str:
        chunks = (
            _to_hex(cell.bits(offset), min(16, length - offset))
            for offset in range(0, length, 16)
        )
        return f"lower({concat(chunks)})"

    return build


def make_mask_builder(
    default_mask: str, alphabets: Mapping[str, str]
) -> Callable[[CellContext], str]:
    """Create a builder that fills the placeholders in the `text` option (or `default_mask`) from their alphabets."""

    def build(cell: CellContext) -> str:
        def make_char_sampler(alphabet: str) -> Callable[[int | str], str]:
            return lambda position: lookup(
                list(alphabet), f"int({cell.below(position, len(alphabet))})"
            )

        return cell.fill_template(
            "text",
            default_mask,
            {
                placeholder: make_char_sampler(alphabet)
                for placeholder, alphabet in alphabets.items()
            },
        )

    return build


def ipv4(cell: CellContext) -> str:
    """Generate an IPv4 address from 1.0.0.0 to 223.255.255.255."""
    octets = [
        f"1 + {cell.below(0, 223)}",
        *(cell.below(draw_index, 256) for draw_index in (1, 2, 3)),
    ]
    return f"concat_ws('.', {', '.join(f'string({octet})' for octet in octets)})"


def make_ipv4_builder(ip_ranges: Iterable[range]) -> Callable[[CellContext], str]:
    """Create a builder that samples IPv4 addresses uniformly from `ip_ranges`."""
    ip_ranges = list(ip_ranges)

    def build(cell: CellContext) -> str:
        index = cell.projection.let(cell.below(0, sum(map(len, ip_ranges))))
        offset = 0
        cases = []
        for ip_range in ip_ranges:
            cases.append(
                f"WHEN {index} < {offset + len(ip_range)} THEN {ip_range.start - offset}"
            )
            offset += len(ip_range)
        address = cell.projection.let(f"{index} + CASE {' '.join(cases)} END")
        octets = (
            f"string(shiftright({address}, {shift}) & 255)" for shift in (24, 16, 8, 0)
        )
        return f"concat_ws('.', {', '.join(octets)})"

    return build


def password(cell: CellContext) -> str:
    """Generate a shuffled password with one character from each class and the rest from any class."""
    alphabets = [
        *PASSWORD_CHAR_CLASSES,
        *["".join(PASSWORD_CHAR_CLASSES)]
        * (PASSWORD_LENGTH - len(PASSWORD_CHAR_CLASSES)),
    ]
    character = (
        f"substring(alphabet, int({cell.below('place', 'length(alphabet)')}) + 1, 1)"
    )
    with_sort_key = f"(alphabet, place) -> struct({cell.bits(f'{PASSWORD_LENGTH} + place')}, {character} AS sign)"
    return f"array_join(sort_array(transform({literal(alphabets)}, {with_sort_key})).sign, '')"


def rgb_color(cell: CellContext) -> str:
    """Generate an RGB color such as 7,130,255."""
    return f"concat_ws(',', {', '.join(f'string({cell.below(draw_index, 256)})' for draw_index in range(3))})"


def ipv6(cell: CellContext) -> str:
    """Generate an IPv6 address in 2001:db8::/32, the range reserved for documentation."""
    groups = (f"hex({cell.bits(draw_index)} & 65535)" for draw_index in range(6))
    return f"lower(concat_ws(':', '2001:db8', {', '.join(groups)}))"


def mac_address(cell: CellContext) -> str:
    """Generate a locally administered MAC address, which is not assigned to any vendor."""
    return f"lower(concat_ws(':', '02', {', '.join(_to_hex(cell.bits(draw_index), 2) for draw_index in range(5))}))"


def hex_color(cell: CellContext) -> str:
    """Generate a hex color such as #1f7a0c."""
    return f"lower(concat('#', {_to_hex(cell.bits(0), 6)}))"


def _network_ranges(networks: Iterable[str]) -> list[range]:
    return [
        range(int(network[0]), int(network[-1]) + 1)
        for network in sorted(map(IPv4Network, networks))
    ]


def _ranges_between_networks(networks: Iterable[str]) -> list[range]:
    return [
        range(lower.stop, upper.start)
        for lower, upper in pairwise(_network_ranges(networks))
    ]


def _to_hex(bits: str, num_digits: int, shift: int = 0) -> str:
    number = (
        bits
        if num_digits == 16
        else f"shiftrightunsigned({bits}, {shift}) & {16**num_digits - 1}"
    )
    return f"lpad(hex({number}), {num_digits}, '0')"


BUILDERS = {
    "uuid4": lambda cell: uuid4_from_seed(cell.seed),
    "md5": make_digest_builder(32),
    "sha1": make_digest_builder(40),
    "sha256": make_digest_builder(64),
    "numerify": make_mask_builder("###", DIGIT_PLACEHOLDER),
    "lexify": make_mask_builder("????", LETTER_PLACEHOLDER),
    "bothify": make_mask_builder("## ??", DIGIT_PLACEHOLDER | LETTER_PLACEHOLDER),
    "hexify": make_mask_builder("^^^^", HEX_PLACEHOLDER),
    "password": password,
    "ipv4": ipv4,
    "ipv4_private": make_ipv4_builder(_network_ranges(PRIVATE_NETWORKS)),
    "ipv4_public": make_ipv4_builder(
        _ranges_between_networks(PRIVATE_NETWORKS + SPECIAL_NETWORKS)
    ),
    "ipv6": ipv6,
    "mac_address": mac_address,
    "hex_color": hex_color,
    "safe_hex_color": lambda cell: f"lower(concat('#', regexp_replace({_to_hex(cell.bits(0), 3)}, '.', '$0$0')))",
    "rgb_color": rgb_color,
    "rgb_css_color": lambda cell: f"concat('rgb(', {rgb_color(cell)}, ')')",
}
