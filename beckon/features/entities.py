"""Entity keys and helpers for statistics that share one definition for members and questions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from beckon.operators.columns import stack_columns

ENTITY_KEYS = {"member": "uid", "question": "qid"}
# Feature column prefix for each entity key.
PREFIXES = {"uid": "u", "qid": "q"}

MEMBER_KEYS = ("snapshot", "uid")
QUESTION_KEYS = ("snapshot", "qid")
PAIR_KEYS = ("snapshot", "uid", "qid")


def explode_by_entity(df: DataFrame) -> DataFrame:
    """Explode each row into a member row and a question row with ``entity`` and ``id``, dropping null ids."""
    id_cols = {entity: col(key) for entity, key in ENTITY_KEYS.items()}
    return df.select(stack_columns(id_cols, "entity", "id"), "*").filter(
        col("id").isNotNull()
    )
