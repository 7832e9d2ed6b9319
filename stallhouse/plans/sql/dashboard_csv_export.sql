WITH exports(export_name, names, row_count, revenue) AS (
    SELECT 'partner_kpi_summary', (SELECT list(column_name) FROM (DESCRIBE FROM partner_kpi_summary)),
           count(*), sum(item_revenue)
    FROM partner_kpi_summary
    UNION ALL
    SELECT 'partner_monthly_performance', (SELECT list(column_name) FROM (DESCRIBE FROM partner_monthly_performance)),
           count(*), sum(item_revenue)
    FROM partner_monthly_performance
    UNION ALL
    SELECT 'partner_scorecard', (SELECT list(column_name) FROM (DESCRIBE FROM partner_scorecard)),
           count(*), sum(item_revenue)
    FROM partner_scorecard
)
SELECT export_name, array_to_string(names, ',') AS header_line, row_count, revenue::DECIMAL(20, 2) AS item_revenue
FROM exports
