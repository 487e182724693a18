"""Exceptions raised when the library cannot generate the requested data."""


class RowmintError(ValueError):
    """Base class for all rowmint exceptions."""


class SpecError(RowmintError):
    """A spec, column, option, format or location is invalid or unsupported."""


class PackError(RowmintError):
    """The locale packs are incomplete, cyclic or too large to serialize with the tasks."""


class TooFewValuesError(RowmintError):
    """A method cannot generate as many distinct values as the job requires."""
