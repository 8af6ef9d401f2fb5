"""Base class and field helper for job arguments."""

from dataclasses import MISSING, dataclass, field, fields
from typing import Any


def setting(
    description: str, default: Any = MISSING, choices: tuple[str, ...] = ()
) -> Any:
    """Declare a job argument, using ``description`` as its CLI help text."""
    return field(default=default, metadata={"help": description, "choices": choices})


@dataclass(frozen=True, kw_only=True)
class Settings:
    """Job arguments. Strings are trimmed because deployment templates often leave whitespace."""

    def __post_init__(self) -> None:
        for field_def in fields(self):
            value = getattr(self, field_def.name)
            if not isinstance(value, str):
                continue
            value = value.strip()
            choices = field_def.metadata["choices"]
            if not value:
                raise ValueError(f"{field_def.name} must not be blank")
            if choices and value not in choices:
                raise ValueError(
                    f"{field_def.name} must be one of {', '.join(choices)}"
                )
            object.__setattr__(self, field_def.name, value)
