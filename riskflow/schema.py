"""Schemas for labelled tables: column names, types and roles."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType


@dataclass(frozen=True)
class RowSchema:
    """The schema of a labelled table.

    Attributes:
        key: primary key columns; never used as features.
        label: the 0/1 target column.
        types: ``int``, ``double`` or ``string`` for the label and every data column, in
            canonical order.
        retired: columns that are still stored but excluded from the features.
        sentinels: per column, the sentinel value that marks missing data.
        key_types: the SQL types of key columns, for untyped sources such as CSV.
    """

    key: tuple[str, ...]
    label: str
    types: Mapping[str, str]
    retired: tuple[str, ...] = ()
    sentinels: Mapping[str, float] = field(default_factory=dict)
    key_types: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Iterable[str],
        label: str,
        retired: Iterable[str] = (),
        sentinels: Mapping[str, float] | None = None,
    ) -> RowSchema:
        """Infer from a DataFrame the string columns to encode and the numeric columns to scale.

        Columns of any other type, such as booleans and timestamps, are not used as features.
        """
        key = tuple(key)
        types = {}
        for column in df.drop(*key).schema:
            if isinstance(column.dataType, StringType):
                types[column.name] = "string"
            elif isinstance(column.dataType, NumericType):
                fits_int = column.dataType.simpleString() in (
                    "tinyint",
                    "smallint",
                    "int",
                )
                types[column.name] = "int" if fits_int else "double"
        return cls(key, label, types, tuple(retired), dict(sentinels or {}))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def features(self) -> list[str]:
        return [
            name
            for name in self.types
            if name != self.label and name not in self.retired
        ]

    @property
    def text_features(self) -> list[str]:
        return [name for name in self.features if self.types[name] == "string"]

    @property
    def numeric_features(self) -> list[str]:
        return [name for name in self.features if self.types[name] != "string"]

    @property
    def required(self) -> list[str]:
        """The columns that a table must have to pass strict cleaning."""
        return [self.label, *self.retired, *self.sentinels]

    def keyed_by(self, *key: str) -> RowSchema:
        """Return a copy of this schema with ``key`` as its primary key."""
        return replace(self, key=key)

    def only(self, columns: Iterable[str]) -> RowSchema:
        """Return a copy of this schema restricted to ``columns``."""
        selected = set(columns)
        return replace(
            self,
            types={
                name: dtype for name, dtype in self.types.items() if name in selected
            },
            retired=tuple(name for name in self.retired if name in selected),
            sentinels={
                name: value
                for name, value in self.sentinels.items()
                if name in selected
            },
        )


# Account application schema: 32 columns in canonical order, of which three are retired and four
# use -1 as a missing-value sentinel.
APPLICATIONS = RowSchema(
    key=("application_id",),
    key_types={"application_id": "bigint"},
    label="fraud_bool",
    types={
        "fraud_bool": "int",
        "income": "double",
        "name_email_similarity": "double",
        "prev_address_months_count": "int",
        "current_address_months_count": "int",
        "customer_age": "int",
        "days_since_request": "double",
        "intended_balcon_amount": "double",
        "payment_type": "string",
        "zip_count_4w": "int",
        "velocity_6h": "double",
        "velocity_24h": "double",
        "velocity_4w": "double",
        "bank_branch_count_8w": "int",
        "date_of_birth_distinct_emails_4w": "int",
        "employment_status": "string",
        "credit_risk_score": "int",
        "email_is_free": "int",
        "housing_status": "string",
        "phone_home_valid": "int",
        "phone_mobile_valid": "int",
        "bank_months_count": "int",
        "has_other_cards": "int",
        "proposed_credit_limit": "double",
        "foreign_request": "int",
        "source": "string",
        "session_length_in_minutes": "double",
        "device_os": "string",
        "keep_alive_session": "int",
        "device_distinct_emails_8w": "int",
        "device_fraud_count": "int",
        "month": "int",
    },
    retired=("prev_address_months_count", "velocity_4w", "bank_months_count"),
    sentinels={
        "current_address_months_count": -1,
        "intended_balcon_amount": -1,
        "session_length_in_minutes": -1,
        "device_distinct_emails_8w": -1,
    },
)
