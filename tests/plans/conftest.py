import pytest

from orderloom.sources.warehouse import Warehouse
from tests.plans.support import VALID_ROWS


@pytest.fixture
def warehouse(spark, shop, tmp_path):
    """Return a warehouse seeded with ``VALID_ROWS``."""
    seeded_warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    seeded_warehouse.replace(shop(**VALID_ROWS))
    return seeded_warehouse
