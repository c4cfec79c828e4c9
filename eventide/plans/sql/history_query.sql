-- The history request with no parameters: every history row that has a definition.
SELECT h.*, d.property_name
FROM property_history h
JOIN (SELECT DISTINCT node_address, property_id, property_name FROM property_definitions) d
  ON h.node_address = d.node_address AND h.property_id = d.property_id
