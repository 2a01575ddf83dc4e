"""Test how many times votes are shuffled before fitting the skill and difficulty model."""

from crowdtab.models.skill import fit_skill_and_difficulty
from crowdtab.session import overridden
from crowdtab.sources.folder import TableFolder
from tests.support.plans import shuffles_of_writes


def test_assigning_surrogate_keys_to_votes_uses_only_two_joins(spark, odd):
    with overridden(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), shuffles_of_writes() as shuffles:
        fit_skill_and_difficulty(TableFolder(spark, odd.path).tables(), iterations=0)
    vote_shuffles = [
        columns
        for columns in shuffles
        if "value" in columns and columns & {"volunteer", "volunteer_no"}
    ]
    assert (
        sum(bool(columns & {"volunteer", "subject"}) for columns in vote_shuffles) == 2
    )
