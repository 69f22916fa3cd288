-- First catalogue rule broken by each basic service and service step.
WITH b AS (SELECT name, maker, model, CASE
    WHEN required_hours < 0 THEN ['negative_hours', CAST(required_hours AS VARCHAR)]
    WHEN quantity < 0 THEN ['negative_quantity', CAST(quantity AS VARCHAR)]
    WHEN labor_charge_type IS NOT NULL AND labor_charge_type NOT IN ('low', 'high') THEN ['labor_type', labor_charge_type]
  END AS v FROM basic_services),
s AS (SELECT st.service_type, st.maker, st.model, st.basic_service, CASE
    WHEN t.derived_type IS NOT NULL AND NOT coalesce(contains(t.base_type, CASE WHEN st.maker IS NOT NULL THEN 'Maintenance' ELSE 'Repair' END), false)
      THEN ['base_type', t.base_type]
    WHEN st.mileage_threshold < 0 THEN ['negative_threshold', CAST(st.mileage_threshold AS VARCHAR)]
  END AS v FROM service_steps st LEFT JOIN service_types t ON t.derived_type = st.service_type)
SELECT 'basic_services' AS table_name, [name, maker, model] AS row_key, v[1] AS rule, v[2] AS value FROM b WHERE v IS NOT NULL
UNION ALL
SELECT 'service_steps', [service_type, maker, model, basic_service], v[1], v[2] FROM s WHERE v IS NOT NULL
