"""Binary search lookups in a small sorted array, without a join."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType


class SortedValues:
    """A sorted array literal embedded in the query plan. The caller must limit its size."""

    def __init__(self, json_values: Sequence[str], element_type: DataType):
        self._size = len(json_values)
        self._values = F.sort_array(
            F.from_json(F.lit(f"[{','.join(json_values)}]"), ArrayType(element_type))
        )

    def __len__(self) -> int:
        return self._size

    def at(self, index: Column) -> Column:
        """Return the value at a zero-based index, or null if it is out of bounds."""
        return F.get(self._values, index)

    def count_below(self, value: Column) -> Column:
        return self._count_leading(lambda element: element < value)

    def count_up_to(self, value: Column) -> Column:
        return self._count_leading(lambda element: element <= value)

    def _count_leading(self, predicate: Callable[[Column], Column]) -> Column:
        """Count the leading values that satisfy `predicate`, using binary search."""
        if not self._size:
            return F.lit(0)
        strides = F.lit([1 << bit for bit in reversed(range(self._size.bit_length()))])
        return F.aggregate(
            strides,
            F.lit(0),
            lambda acc, stride: F.when(
                predicate(self.at(acc + stride - 1)), acc + stride
            ).otherwise(acc),
        )
