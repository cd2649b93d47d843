"""A model's input layout at serving time, and the template row that supplies defaults for omitted inputs."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from riskframe.execution import WIDE_ROW_CONFIG, session_defaults
from riskframe.functions.columns import NUMERIC_TYPES, literal, quoted
from riskframe.functions.features import FEATURES
from riskframe.operators.identity import Payments
from riskframe.operators.preparation import CATEGORICAL, ENGINEERED, NUMERIC, ModelInput
from riskframe.schema import IDENTITY_TYPES, KEY, LABEL, UNKNOWN

SAMPLE_ROWS = 50
INDEX_SUFFIX = "_idx"


@dataclass(frozen=True)
class Template:
    """The first joined payments, with missing values filled. The first row provides the serving defaults."""

    types: Mapping[str, str]
    samples: Sequence[Mapping[str, object]]

    @classmethod
    def take(
        cls,
        payments: Payments,
        num_rows: int = 1,
        columns: Collection[str] | None = None,
    ) -> Template:
        """Take the first rows of the join, ordered by key and then by each identity column; all columns by default.

        The payments are selected by scanning only the key column. Only the matching rows are then read and joined.
        """
        keys = [
            row[KEY]
            for row in payments.transactions.select(KEY)
            .orderBy(KEY)
            .limit(num_rows)
            .collect()
        ]
        sort_columns = [
            name
            for name in payments.types
            if name in IDENTITY_TYPES or name in payments.identity_columns
        ]
        drop_columns = (
            set()
            if columns is None
            else set(payments.types) - {*columns, *sort_columns}
        )

        def take_first_rows(df: DataFrame) -> DataFrame:
            sort_key = expr(
                f"struct({', '.join(quoted(name) for name in sort_columns if name in df.columns)})"
            )
            return (
                df.filter(col(KEY).isin(keys))
                .drop(LABEL, *drop_columns)
                .orderBy(sort_key)
                .limit(num_rows)
            )

        # Limiting before the join is safe: neither side can contribute more rows, even with duplicate keys.
        sample_df = take_first_rows(payments.transactions)
        if payments.identities is not None:
            sample_df = take_first_rows(
                sample_df.join(take_first_rows(payments.identities), KEY, "left")
            )
        types = dict(sample_df.dtypes)
        with session_defaults(sample_df.sparkSession, WIDE_ROW_CONFIG):
            return cls(
                types,
                [
                    _fill_missing_values(row.asDict(), types)
                    for row in sample_df.collect()
                ],
            )

    @property
    def row(self) -> Mapping[str, object]:
        """The default value of every column; zero or ``UNKNOWN`` if there were no payments."""
        return self.samples[0] if self.samples else _fill_missing_values({}, self.types)

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{quoted(name)} {dtype}" for name, dtype in self.types.items()
        )

    def number(self, name: str) -> float:
        """Return the default for a numeric input, or 0 if there is no numeric column with that name."""
        return float(self.row[name]) if self.types.get(name) in NUMERIC_TYPES else 0.0

    def text(self, name: str) -> str:
        """Return the default for a categorical input, or ``UNKNOWN`` if there is no string column with that name."""
        return self.row[name] if self.types.get(name) == "string" else UNKNOWN

    def as_struct(self) -> Column:
        """Return the template row as a struct literal."""
        return literal(dict(self.row), self.schema)


def _fill_missing_values(
    row: Mapping[str, object], types: Mapping[str, str]
) -> dict[str, object]:
    type_defaults = {
        "int": 0,
        "bigint": 0,
        "float": 0.0,
        "double": 0.0,
        "string": UNKNOWN,
    }
    present_values = {
        name: value
        for name, value in row.items()
        if value is not None and value == value
    }
    return {
        name: present_values.get(name, type_defaults.get(dtype))
        for name, dtype in types.items()
    }


def collect_inputs(model_inputs: DataFrame) -> list[ModelInput]:
    """Collect stored ``input_no`` and ``input_name`` rows, inferring each input's kind from its name."""

    def parse_input(input_no: int, name: str) -> ModelInput:
        if name.endswith(INDEX_SUFFIX):
            return ModelInput(input_no, name.removesuffix(INDEX_SUFFIX), CATEGORICAL)
        return ModelInput(input_no, name, ENGINEERED if name in FEATURES else NUMERIC)

    return [
        parse_input(row.input_no, row.input_name)
        for row in model_inputs.orderBy("input_no").collect()
    ]


@dataclass(frozen=True)
class InputLayout:
    """The columns in an aligned row's ``numbers`` array (with their defaults) and ``categories`` array."""

    number_defaults: Mapping[str, float]
    categorical: Sequence[str]

    @classmethod
    def of(cls, inputs: Sequence[ModelInput], template: Template) -> InputLayout:
        """Build the layout for a model's inputs. Engineered inputs are excluded because they are always derived."""
        return cls(
            {
                entry.feature: template.number(entry.feature)
                for entry in inputs
                if entry.kind == NUMERIC
            },
            [entry.feature for entry in inputs if entry.kind == CATEGORICAL],
        )
