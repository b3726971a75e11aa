"""Typed field definitions shared by message, table and log schemas."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum, auto


class FieldKind(Enum):
    """The logical type of a field, which determines the values it accepts."""

    TEXT = "any string"
    UUID = "32 hex digits in a usual UUID spelling"
    TIME = "an ISO 8601 date or time, in UTC unless it has an offset"
    NUMBER = "any number"
    MONEY = "a number below 100 million in size, rounded to cents"
    AMOUNT = "positive money in whole cents"
    INT = "a whole number of 32 bits"
    BIGINT = "a whole number of 64 bits"
    COUNT = "an int of 1 or more"
    FLAG = "a boolean, or a usual spelling of one"
    JSON = "any JSON value"

    @property
    def sql_type(self) -> str:
        return _SQL_TYPES.get(self, "string")


_SQL_TYPES = {
    FieldKind.TIME: "timestamp",
    FieldKind.NUMBER: "double",
    FieldKind.MONEY: "decimal(10,2)",
    FieldKind.AMOUNT: "decimal(10,2)",
    FieldKind.INT: "int",
    FieldKind.BIGINT: "bigint",
    FieldKind.COUNT: "int",
    FieldKind.FLAG: "boolean",
}


class DerivedDefault(Enum):
    """Non-constant defaults, computed when a row is read."""

    FRESH_ID = auto()
    NOW = auto()
    TOPIC_TYPE = auto()
    DAY_KEY = auto()


@dataclass(frozen=True)
class Field:
    """A schema field. `default` applies when the field is missing, never when it is explicitly null."""

    name: str
    kind: FieldKind = FieldKind.TEXT
    choices: tuple[str, ...] = ()
    default: DerivedDefault | str | int | bool | None = None
    nullable: bool = False
    max_length: int | None = None

    @property
    def required(self) -> bool:
        return self.default is None and not self.nullable
