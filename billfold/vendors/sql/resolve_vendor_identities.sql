-- uses: vendor_entries
WITH RECURSIVE entries AS (
    SELECT *, row_number() OVER (ORDER BY vendor_name, vendor_address NULLS FIRST) AS id,
           translate(lower(vendor_name), ' .,', '') AS simplified
    FROM vendor_entries WHERE vendor_name <> ''
), links AS (
    SELECT a.id AS one, b.id AS other FROM entries a JOIN entries b USING (simplified)
    WHERE simplified <> ''
    UNION
    SELECT a.id, b.id FROM entries a JOIN entries b USING (vendor_address) WHERE vendor_address <> ''
), reachable (id, reached) AS (
    SELECT id, id FROM entries
    UNION
    SELECT id, other FROM reachable JOIN links ON one = reached
), identities AS (
    SELECT id, min(reached) AS smallest, count(*) AS identity_size FROM reachable GROUP BY id
)
SELECT e.vendor_name, e.vendor_address, s.vendor_name AS identity_name,
       s.vendor_address AS identity_address, identity_size
FROM entries e JOIN identities i ON i.id = e.id JOIN entries s ON s.id = i.smallest
