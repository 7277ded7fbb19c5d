"""Reference SQL (DuckDB dialect) stating what each housing job returns."""


def _fold(x: str) -> str:
    """Comparison key ignoring case and trailing spaces."""
    return f"lower(rtrim({x}, ' '))"


def _before(x: str) -> str:
    return f"(CASE WHEN strpos({x}, ',') > 0 THEN substr({x}, 1, strpos({x}, ',') - 1) ELSE {x} END)"


def _after(x: str) -> str:
    return f"(CASE WHEN strpos({x}, ',') > 0 THEN substr({x}, strpos({x}, ',') + 1) END)"


def _part(x: str, n: int) -> str:
    parts = f"string_split(replace({x}, ',', '.'), '.')"
    return f"(CASE WHEN len({parts}) <= 4 THEN nullif({parts}[-{n}], '') END)"


_FILLED = f"""
  SELECT h.*, coalesce(h.PropertyAddress, d.donor) AS filled
  FROM housing h LEFT JOIN (
    SELECT {_fold('ParcelID')} AS pk, arg_min(PropertyAddress, UniqueID) AS donor
    FROM housing WHERE PropertyAddress IS NOT NULL GROUP BY pk) d
  ON {_fold('h.ParcelID')} = d.pk"""

_RANKED = f"""
  SELECT *, row_number() OVER (
      PARTITION BY {_fold('ParcelID')}, {_fold('filled')}, SalePrice, CAST(SaleDate AS DATE),
                   {_fold('LegalReference')}
      ORDER BY UniqueID) AS row_num
  FROM ({_FILLED})"""

FILL_ADDRESSES_SQL = f"SELECT UniqueID, ParcelID, filled AS PropertyAddress FROM ({_FILLED})"

ADDRESS_PEERS_SQL = f"""
SELECT a.UniqueID, a.ParcelID, b.UniqueID AS peer_unique_id,
       b.PropertyAddress AS peer_property_address,
       coalesce(a.PropertyAddress, b.PropertyAddress) AS proposed_address
FROM housing a JOIN housing b
  ON {_fold('a.ParcelID')} = {_fold('b.ParcelID')} AND a.UniqueID <> b.UniqueID
WHERE a.PropertyAddress IS NULL"""

PROPERTY_ADDRESS_SPLIT_SQL = f"""
SELECT UniqueID, {_before('PropertyAddress')} AS PropertySplitAddress,
       {_after('PropertyAddress')} AS PropertySplitCity
FROM housing"""

OWNER_ADDRESS_SPLIT_SQL = f"""
SELECT UniqueID, {_part('OwnerAddress', 3)} AS OwnerSplitAddress,
       {_part('OwnerAddress', 2)} AS OwnerSplitCity, {_part('OwnerAddress', 1)} AS OwnerSplitState
FROM housing"""

SOLD_AS_VACANT_COUNTS_SQL = f"""
SELECT min(SoldAsVacant) AS SoldAsVacant, count(SoldAsVacant) AS n
FROM housing GROUP BY {_fold('SoldAsVacant')}"""

DUPLICATES_SQL = f"""
SELECT UniqueID, ParcelID, filled AS PropertyAddress, SalePrice,
       CAST(SaleDate AS DATE) AS sale_day, LegalReference, row_num
FROM ({_RANKED}) WHERE row_num > 1"""

REMOVE_DUPLICATES_SQL = f"""
SELECT UniqueID, ParcelID, LandUse, PropertyAddress, SaleDate, SalePrice, LegalReference,
       SoldAsVacant, OwnerName, OwnerAddress, Acreage, TaxDistrict, LandValue, BuildingValue,
       TotalValue, YearBuilt, Bedrooms, FullBath, HalfBath
FROM ({_RANKED}) WHERE row_num = 1"""

CLEAN_HOUSING_SQL = f"""
SELECT UniqueID, ParcelID, LandUse, SalePrice, LegalReference,
       CASE WHEN {_fold('SoldAsVacant')} = 'y' THEN 'Yes'
            WHEN {_fold('SoldAsVacant')} = 'n' THEN 'No' ELSE SoldAsVacant END AS SoldAsVacant,
       OwnerName, Acreage, TaxDistrict, LandValue, BuildingValue, TotalValue, YearBuilt,
       Bedrooms, FullBath, HalfBath, CAST(SaleDate AS DATE) AS SaleDateConverted,
       {_before('filled')} AS PropertySplitAddress, {_after('filled')} AS PropertySplitCity,
       {_part('OwnerAddress', 3)} AS OwnerSplitAddress, {_part('OwnerAddress', 2)} AS OwnerSplitCity,
       {_part('OwnerAddress', 1)} AS OwnerSplitState
FROM ({_RANKED}) WHERE row_num = 1"""
