"""Exception types that callers can handle."""


class TermlensError(Exception):
    """Base class for all termlens exceptions."""


class SourceError(TermlensError):
    """An input source is missing, unreachable or has an unexpected schema."""


class BadDataError(TermlensError):
    """A job in strict mode encountered invalid values."""


class TableExistsError(TermlensError):
    """The table being created already exists."""


class UnfinishedJobError(TermlensError):
    """A previous job was interrupted and must be rerun to complete."""


class ScriptError(TermlensError):
    """A statement in an SQL script failed."""


class ConvergenceError(TermlensError):
    """An iterative job reached its iteration limit without converging."""
