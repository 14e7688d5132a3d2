"""Table-valued functions: parameterized queries defined once and callable from Python or SQL."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from equitide.sources.tables import InputTables

REQUIRED = inspect.Parameter.empty


@dataclass(frozen=True)
class Parameter:
    """A table function parameter. If ``choices`` is set, it restricts each comma-separated value."""

    name: str
    sql_type: str
    default: object = REQUIRED
    choices: Sequence[str] = ()

    @property
    def refusal(self) -> str:
        return f"{self.name} must be among {', '.join(self.choices)}"

    def check(self, value: object) -> None:
        if self.choices and not set(str(value).split(",")) <= set(self.choices):
            raise ValueError(f"{self.refusal}, not {value!r}")

    def declaration(self) -> str:
        if self.default is REQUIRED:
            return f"{self.name} {self.sql_type}"
        default = "NULL" if self.default is None else repr(self.default)
        return f"{self.name} {self.sql_type} DEFAULT {default}"

    def checked_in(self, function_name: str) -> str:
        value = f"{function_name}.{self.name}"
        if not self.choices:
            return value
        invalid = f"array_except(split({value}, ','), array({', '.join(map(repr, self.choices))}))"
        return f"if(array_size({invalid}) = 0, {value}, raise_error('{self.refusal}'))"


@dataclass(frozen=True)
class TableFunction:
    """A Spark SQL query whose ``body`` references inputs as ``{view}`` and parameters as ``:name``.

    Arguments are bound as constants in both Python and SQL calls, so predicates are pushed down
    and filters on omitted arguments are optimized out of the plan.
    """

    name: str
    parameters: Sequence[Parameter]
    body: str
    views: Mapping[str, Callable[[InputTables], DataFrame]]

    @property
    def view_names(self) -> list[str]:
        return sorted(set(re.findall(r"\{(\w+)\}", self.body)))

    def __call__(
        self, tables: InputTables, *args: object, **kwargs: object
    ) -> DataFrame:
        kind = inspect.Parameter.POSITIONAL_OR_KEYWORD
        signature = [
            inspect.Parameter(p.name, kind, default=p.default) for p in self.parameters
        ]
        bound_args = inspect.Signature(signature).bind(*args, **kwargs)
        bound_args.apply_defaults()
        for parameter in self.parameters:
            parameter.check(bound_args.arguments[parameter.name])
        body = self._with_parameters(lambda p: f"CAST(:{p.name} AS {p.sql_type})")
        inputs = {name: self.views[name](tables) for name in self.view_names}
        return tables.spark.sql(body, args=dict(bound_args.arguments), **inputs)

    def for_one(self, name: str, parameter_name: str, column: str) -> TableFunction:
        """Derive a function that filters on ``column``, taking the value as its first argument.

        The predicate is a plain equality, so a LATERAL call becomes an equi-join on that column.
        """
        body = f"SELECT * FROM ({self.body}) WHERE {column} = :{parameter_name}"
        parameters = [Parameter(parameter_name, "STRING"), *self.parameters]
        return TableFunction(name, parameters, body, self.views)

    def definition(self) -> str:
        """Return the CREATE FUNCTION statement, reading inputs from temp views of the same name."""
        body = self._with_parameters(lambda parameter: parameter.checked_in(self.name))
        declarations = ", ".join(
            parameter.declaration() for parameter in self.parameters
        )
        return (
            f"CREATE OR REPLACE TEMPORARY FUNCTION {self.name}({declarations}) RETURNS TABLE "
            f"RETURN {body.format(**{name: name for name in self.view_names})}"
        )

    def _with_parameters(self, render: Callable[[Parameter], str]) -> str:
        rendered = {parameter.name: render(parameter) for parameter in self.parameters}
        return re.sub(r":(\w+)", lambda match: rendered[match[1]], self.body)


def register(functions: Sequence[TableFunction], tables: InputTables) -> None:
    """Register the SQL functions and their input views in the tables' SparkSession."""
    views = {
        name: function.views[name]
        for function in functions
        for name in function.view_names
    }
    for name, build_view in views.items():
        build_view(tables).createOrReplaceTempView(name)
    for function in functions:
        tables.spark.sql(function.definition())
