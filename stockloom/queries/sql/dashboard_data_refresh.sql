SELECT * FROM (VALUES
    ('executive_summary', (SELECT count(*) FROM $executive_summary)),
    ('revenue_by_region', (SELECT count(*) FROM $revenue_by_region)),
    ('store_ranking', (SELECT count(*) FROM $store_ranking)),
    ('store_scatter', (SELECT count(*) FROM $store_scatter)),
    ('exception_worklist', (SELECT count(*) FROM $exception_worklist)),
    ('store_allocation_ranking', (SELECT count(*) FROM $store_allocation_ranking)),
    ('category_week_heatmap', (SELECT count(*) FROM $category_week_heatmap)),
    ('promo_lift', (SELECT count(*) FROM $promo_lift)),
    ('category_momentum', (SELECT count(*) FROM $category_momentum)),
    ('declining_stores', (SELECT count(*) FROM $declining_stores))
) AS datasets(dataset, row_count)
