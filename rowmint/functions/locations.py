"""SQL expressions for parsing request locations and mapping them to directories under a delivery root."""

REMOTE_PREFIX = "s3://"

_READABLE_PREFIX_LENGTH = 48


def is_remote(location: str) -> str:
    """Check whether the location is in the object store. Never NULL."""
    return f"coalesce(startswith({location}, '{REMOTE_PREFIX}'), false)"


def extract_bucket(location: str) -> str:
    """Extract the bucket name, or NULL if the location is not remote."""
    return f"IF({is_remote(location)}, split({location}, '/', 4)[2], NULL)"


def extract_object_key(location: str) -> str:
    """Extract the object key, or NULL if the location is not remote or has no slash after the bucket."""
    return f"IF({is_remote(location)}, get(split({location}, '/', 4), 3), NULL)"


def is_bare_bucket(location: str) -> str:
    """Check whether the location is a bucket with no object key."""
    return f"({is_remote(location)} AND {extract_object_key(location)} IS NULL)"


def is_spec_path(location: str) -> str:
    """Check whether the location ends in .json (case-insensitive). Never NULL."""
    return f"coalesce(lower(right({location}, 5)) = '.json', false)"


def folder_of(location: str) -> str:
    """Derive a directory name from a sanitized prefix of the location and a hash of the full location.

    Locations come from input data, so they are never used directly as paths. This prevents collisions, path
    traversal outside the root and overlong names. Jobs store the original locations in their records.
    """
    prefix = f"regexp_replace(left({location}, {_READABLE_PREFIX_LENGTH}), '[^A-Za-z0-9]+', '-')"
    return f"concat('at-', {prefix}, '-', left(sha2({location}, 256), 32))"
