"""Distinguish keys and tokens from random text by decoding them and validating their full structure.

Public keys, certificates and digests also decode successfully, but match none of these formats.
"""

import base64
import json
import re
from bisect import bisect_right
from collections.abc import Iterator
from contextlib import suppress
from itertools import accumulate, pairwise
from typing import NamedTuple

_BASE64 = "[A-Za-z0-9+/_-]"
_LINE_BREAK = r"(?:\r?\n|(?:\\r)?\\n)[\x20\t]*+"
_ARMOR_BOUNDARY = r"-----{} [A-Z0-9\x20]{{0,20}}PRIVATE KEY(?: BLOCK)?-----"
_ARMORED_KEY_PATTERN = (
    _ARMOR_BOUNDARY.format("BEGIN")
    + r"((?:[^-]++|-(?!----))*+)"
    + _ARMOR_BOUNDARY.format("END")
)
_BASE64_RUN_PATTERN = rf"(?<!{_BASE64}){_BASE64}{{40,}}+(?:{_LINE_BREAK}{_BASE64}{{40,}}+)*+({_LINE_BREAK}{_BASE64}++)?+={{0,2}}"
# A base64-encoded JSON object starts with "ey" or "ew".
_JWT_PATTERN = r"(?<![A-Za-z0-9_-])e[wy][A-Za-z0-9_-]{14,}+(?:\.[A-Za-z0-9_-]*+){2,4}"
# A JSON object with a "kty" (key type) member and no nested objects, possibly escaped inside a string.
_JWK_PATTERN = r'\{(?=[^{}]*?"kty\\?")[^{}]*+\}'
# Patterns that select candidates for decoding. They behave the same in Java and Python and run in linear time.
CANDIDATE_PATTERNS = (
    f"{_ARMORED_KEY_PATTERN}|{_BASE64_RUN_PATTERN}",
    _JWT_PATTERN,
    _JWK_PATTERN,
)
# The base64 or hex prefix of a DER sequence, and the name or path separators that are also valid base64.
_SEQUENCE_START = re.compile("M[A-I]|(?:0x)?30")
_SEPARATORS = tuple("/_+-")

INTEGER = 0x02
OCTET_STRING = 0x04
OBJECT_ID = 0x06
SEQUENCE = 0x30
# DER-encoded OIDs. The first four are X25519, X448, Ed25519 and Ed448, mapped to their key size in bytes.
CURVE_KEY_BYTES = {"2b656e": 32, "2b656f": 56, "2b6570": 32, "2b6571": 57}
DSA = "2a8648ce380401"
PKCS5 = "2a864886f70d0105"
PKCS7 = "2a864886f70d0107"
PKCS12 = "2a864886f70d010c"
OPENSSH_MAGIC = b"openssh-key-v1\0"
# OpenPGP secret-key packet tag and public-key algorithm IDs (RFC 9580).
PGP_SECRET_KEY = 5
PGP_ALGORITHMS = {1, 2, 3, 16, 17, 18, 19, 22, 25, 26, 27, 28}
# Valid signature sizes in bytes for each JWS algorithm (RFC 7518, 8037 and 8812).
SIGNATURE_BYTES = {
    **{f"HS{bits}": [bits // 8] for bits in (256, 384, 512)},
    **{
        f"{padding}S{bits}": range(128, 1025, 32)
        for padding in "RP"
        for bits in (256, 384, 512)
    },
    **{
        "ES256": [64],
        "ES256K": [64],
        "ES384": [96],
        "ES512": [132],
        "EdDSA": [64, 114],
    },
}
# IV and authentication tag sizes in bytes for each JWE content encryption algorithm.
JWE_IV_TAG_BYTES = {
    **{f"A{bits}GCM": (12, 16) for bits in (128, 192, 256)},
    **{f"A{bits}CBC-HS{2 * bits}": (16, bits // 8) for bits in (128, 192, 256)},
}
# Size in bytes of the private value and of each coordinate for each JWK curve (RFC 7518, 8037 and 8812).
JWK_CURVE_BYTES = {
    **{"P-256": 32, "P-384": 48, "P-521": 66, "secp256k1": 32},
    **{"Ed25519": 32, "Ed448": 57, "X25519": 32, "X448": 56},
}
LEAST_SYMMETRIC_BYTES = 16
LEAST_MODULUS_BITS = 512


class ConfirmedSecret(NamedTuple):
    """A secret's kind and its start and end offsets within the candidate string."""

    kind: str
    start: int
    end: int


def confirm(candidate: str) -> list[ConfirmedSecret]:
    """Return the non-overlapping secrets in a ``CANDIDATE_PATTERNS`` match, ordered by offset."""
    if armor_match := re.fullmatch(_ARMORED_KEY_PATTERN, candidate):
        kind = _classify_armored(armor_match[1])
    elif candidate.startswith("{"):
        kind = _classify_jwk(candidate)
    elif "." in candidate:
        token = _parse_jwt(candidate.split("."))
        return [token] if token else []
    else:
        return _find_secrets_in_run(candidate)
    return [ConfirmedSecret(kind, 0, len(candidate))] if kind else []


def _find_secrets_in_run(run: str) -> list[ConfirmedSecret]:
    """Find secrets in base64 or hex lines: a single secret, a list of them, or keys embedded in other values."""
    lines = re.split(_LINE_BREAK, run)
    joined = "".join(lines)
    last_break = re.fullmatch(_BASE64_RUN_PATTERN, run).start(1)
    if kind := _classify_encoded(joined):
        return [ConfirmedSecret(kind, 0, len(run))]
    # A short trailing line may be the end of the key or unrelated text, so retry without it.
    if last_break > 0 and (kind := _classify_encoded("".join(lines[:-1]))):
        return [ConfirmedSecret(kind, 0, last_break)]

    line_offsets = [*accumulate(map(len, lines), initial=0)]
    line_starts = [
        0,
        *(line_break.end() for line_break in re.finditer(_LINE_BREAK, run)),
    ]

    def to_run_offset(joined_offset: int) -> int:
        line_index = bisect_right(line_offsets, joined_offset) - 1
        return line_starts[line_index] + joined_offset - line_offsets[line_index]

    matches = [*_find_embedded_keys(joined, set(line_offsets))]
    if len(lines) > 1:
        kinds = map(_classify_encoded, lines)
        matches += [
            ConfirmedSecret(kind, *span)
            for kind, span in zip(kinds, pairwise(line_offsets))
            if kind
        ]
    secrets, prev_end = [], 0
    for kind, start, end in sorted(
        matches, key=lambda secret: (secret.start, -secret.end)
    ):
        if start >= prev_end:
            secrets.append(
                ConfirmedSecret(kind, to_run_offset(start), to_run_offset(end - 1) + 1)
            )
            prev_end = end
    return secrets


def _find_embedded_keys(text: str, line_ends: set[int]) -> Iterator[ConfirmedSecret]:
    """Yield DER keys that follow a separator or end at a separator or line end, sized by their length field."""
    for prefix_match in _SEQUENCE_START.finditer(text):
        is_hex = prefix_match[0].endswith("30")
        start = prefix_match.end() - 2
        decode = bytes.fromhex if is_hex else _decode_base64
        with suppress(ValueError):
            size = _der_key_length(decode(text[start : start + 12]))
            end = start + (2 * size if is_hex else -(-4 * size // 3))
            end = len(text) if text.startswith("=", end) else end
            ends_at_boundary = end in line_ends or text.startswith(_SEPARATORS, end)
            _require(
                end <= len(text)
                and (
                    ends_at_boundary
                    or text.endswith(_SEPARATORS, 0, prefix_match.start())
                )
            )
            yield ConfirmedSecret(
                _parse_der_key(decode(text[start:end].rstrip("="))),
                prefix_match.start(),
                end,
            )


def _der_key_length(prefix: bytes) -> int:
    """Return the total byte length of a DER sequence from its first bytes, which must look like a key's."""
    reader = _Reader(prefix)
    _, length = reader.take(2)
    _require(length <= 0x82)
    length = reader.number(length & 0x7F) if length & 0x80 else length
    header_length = len(prefix) - reader.left
    _require(reader.number(1) in (INTEGER, SEQUENCE))
    return header_length + length


def _classify_jwk(text: str) -> str | None:
    """Classify a JSON Web Key, validating its private members against its key type and public members."""
    with suppress(ValueError, RecursionError):
        fields = json.loads(text if '"kty"' in text else json.loads(f'"{text}"'))

        def decode_member(name: str) -> bytes:
            _require(isinstance(fields.get(name), str))
            return _decode_base64(fields[name])

        match fields.get("kty"):
            case "oct" if len(decode_member("k")) >= LEAST_SYMMETRIC_BYTES:
                return "symmetric_key"
            case "EC" | "OKP" if (
                len(decode_member("d"))
                == len(decode_member("x"))
                == JWK_CURVE_BYTES.get(str(fields.get("crv")))
            ):
                return "ec_private_key"
            case "RSA":
                modulus, private_exponent = (
                    int.from_bytes(decode_member(name)) for name in "nd"
                )
                _require(
                    modulus.bit_length() >= LEAST_MODULUS_BITS
                    and modulus >> 64 < private_exponent < modulus
                )
                primes = (
                    int.from_bytes(decode_member(name))
                    for name in "pq"
                    if name in fields
                )
                _require(all(prime > 1 and modulus % prime == 0 for prime in primes))
                return "rsa_private_key"
    return None


def _classify_encoded(text: str) -> str | None:
    for decode in (
        lambda: bytes.fromhex(text.removeprefix("0x")),
        lambda: _decode_base64(text),
    ):
        with suppress(ValueError):
            return _classify_bytes(decode())
    return None


def _classify_bytes(data: bytes) -> str:
    """Classify bytes that are a secret or text containing one. Otherwise raise ``ValueError``, like the parsers."""
    for parse in (
        _parse_der_key,
        _parse_openssh_key,
        _parse_pgp_key,
        _parse_fernet_token,
    ):
        with suppress(ValueError):
            return parse(data)
    text = data.decode()
    nested_secrets = (
        confirm(match[0])
        for pattern in CANDIDATE_PATTERNS
        for match in re.finditer(pattern, text)
    )
    _require(secrets := next(filter(None, nested_secrets), None))
    return secrets[0].kind


def _classify_armored(content: str) -> str | None:
    lines = re.split(r"[\r\n]|\\[rn]", content)
    # Strip what is not key material: headers, the OpenPGP checksum after the padding, and source code quoting.
    body = " ".join(line for line in lines if ":" not in line).partition("=")[0]
    body = re.sub(r"""["']\s*\+\s*["']|[^A-Za-z0-9+/]""", "", body)
    if dek_info := re.search(
        r"DEK-Info: [A-Z0-9-]+-CBC,([0-9A-Fa-f]{32}|[0-9A-Fa-f]{16})\b", content
    ):
        n_blocks, remainder = divmod(len(body) * 3 // 4, len(dek_info[1]) // 2)
        return "encrypted_private_key" if n_blocks > 2 and not remainder else None
    return _classify_encoded(body)


def _parse_jwt(parts: list[str]) -> ConfirmedSecret | None:
    """Parse a JWT whose signature (JWS) or IV and tag (JWE) have the sizes required by its header's algorithm."""
    with suppress(ValueError, RecursionError):
        header, _, signature = map(_decode_base64, parts[:3])
        _require(isinstance(fields := json.loads(header), dict) and "alg" in fields)
        if len(signature) in SIGNATURE_BYTES.get(str(fields["alg"]), []):
            return ConfirmedSecret("signed_token", 0, len(".".join(parts[:3])))
        _, _, iv, _, tag = map(_decode_base64, parts)
        if (len(iv), len(tag)) == JWE_IV_TAG_BYTES.get(str(fields.get("enc"))):
            return ConfirmedSecret("encrypted_token", 0, len(".".join(parts)))
    return None


def _parse_fernet_token(data: bytes) -> str:
    """Validate the Fernet layout: version, 64-bit timestamp, IV, whole cipher blocks and HMAC."""
    _require(
        data.startswith(b"\x80\0\0\0\0")
        and len(data) >= 73
        and (len(data) - 57) % 16 == 0
    )
    return "encrypted_token"


def _parse_der_key(data: bytes) -> str:
    """Classify a PKCS #1, SEC 1 or OpenSSL DSA key (bare or wrapped in PKCS #8), or an encrypted container."""
    tags, values = _parse_der_sequence(data)
    if tags[:3] == [INTEGER, SEQUENCE, OCTET_STRING] and values[0] in (b"\0", b"\1"):
        algorithm = _parse_algorithm_oid(values[1])
        if algorithm in CURVE_KEY_BYTES:
            _require(
                len(_parse_single_der_element(OCTET_STRING, values[2]))
                == CURVE_KEY_BYTES[algorithm]
            )
            return "ec_private_key"
        if algorithm == DSA:
            _parse_single_der_element(INTEGER, values[2])
            return "dsa_private_key"
        return _classify_traditional_key(*_parse_der_sequence(values[2]))
    if tags == [SEQUENCE, OCTET_STRING] and _parse_algorithm_oid(values[0]).startswith(
        (PKCS5, PKCS12)
    ):
        return "encrypted_private_key"
    if (
        tags[:2] == [INTEGER, SEQUENCE]
        and values[0] == b"\3"
        and _parse_algorithm_oid(values[1]).startswith(PKCS7)
    ):
        return "key_store"
    return _classify_traditional_key(tags, values)


def _classify_traditional_key(tags: list[int], values: list[bytes]) -> str:
    integers = [int.from_bytes(value) for value in values[:6]]
    if tags == [INTEGER] * 9:
        version, modulus, _, _, prime_p, prime_q = integers
        _require(version == 0 and modulus == prime_p * prime_q > 0)
        return "rsa_private_key"
    if tags == [INTEGER] * 6:
        version, prime, subgroup_order, _, _, private_key = integers
        _require(
            version == 0
            and 0 < private_key < subgroup_order
            and prime % subgroup_order == 1
        )
        return "dsa_private_key"
    _require(
        tags[:2] == [INTEGER, OCTET_STRING]
        and integers[0] == 1
        and 20 <= len(values[1]) <= 72
    )
    return "ec_private_key"


def _parse_openssh_key(data: bytes) -> str:
    """Parse OpenSSH's length-prefixed fields. An unencrypted private section starts with two equal check integers."""
    reader = _Reader(data)
    _require(reader.take(len(OPENSSH_MAGIC)) == OPENSSH_MAGIC)
    cipher = reader.string()
    _ = reader.string()
    _ = reader.string()
    for _ in range(reader.number(4)):
        _Reader(reader.string()).string()
    private_section = reader.string()
    _require(private_section and len(private_section) % 8 == 0)
    if cipher != b"none":
        _require(reader.left in (0, 16))
        return "encrypted_private_key"
    _require(not reader.left and private_section[:4] == private_section[4:8])
    return "ssh_private_key"


def _parse_pgp_key(data: bytes) -> str:
    """Validate that the data consists of complete OpenPGP packets, starting with a secret-key packet."""
    reader = _Reader(data)
    tag, body = _read_pgp_packet(reader)
    _require(
        tag == PGP_SECRET_KEY
        and len(body) > 32
        and body[0] in (4, 5, 6)
        and body[5] in PGP_ALGORITHMS
    )
    while reader.left:
        _read_pgp_packet(reader)
    return "pgp_private_key"


def _read_pgp_packet(reader: "_Reader") -> tuple[int, bytes]:
    header = reader.number(1)
    _require(header & 0x80)
    if not header & 0x40:
        return header >> 2 & 0x0F, reader.take(reader.number(1 << (header & 3)))
    length = reader.number(1)
    if length == 255:
        length = reader.number(4)
    elif length >= 192:
        length = (length - 192 << 8) + reader.number(1) + 192
    return header & 0x3F, reader.take(length)


class _Reader:
    def __init__(self, data: bytes):
        self._data, self.left = data, len(data)

    def take(self, size: int) -> bytes:
        _require(size <= self.left)
        start, self.left = len(self._data) - self.left, self.left - size
        return self._data[start : start + size]

    def number(self, size: int) -> int:
        return int.from_bytes(self.take(size))

    def string(self) -> bytes:
        return self.take(self.number(4))

    def element(self) -> tuple[int, bytes]:
        """Read one DER element and return its tag and content."""
        tag, length = self.take(2)
        return tag, self.take(self.number(length & 0x7F) if length & 0x80 else length)


def _parse_single_der_element(expected_tag: int, data: bytes) -> bytes:
    reader = _Reader(data)
    actual_tag, content = reader.element()
    _require(actual_tag == expected_tag and not reader.left)
    return content


def _parse_der_sequence(data: bytes) -> tuple[list[int], list[bytes]]:
    reader = _Reader(_parse_single_der_element(SEQUENCE, data))
    elements = []
    while reader.left:
        elements.append(reader.element())
    return [tag for tag, _ in elements], [value for _, value in elements]


def _parse_algorithm_oid(identifier: bytes) -> str:
    tag, value = _Reader(identifier).element()
    _require(tag == OBJECT_ID)
    return value.hex()


def _decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding."""
    return base64.urlsafe_b64decode(text.rstrip("=") + "==")


def _require(condition: object) -> None:
    if not condition:
        raise ValueError("not of this format")
