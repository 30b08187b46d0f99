SELECT distribution_cost_id, date_key, channel_id,
       if(raw.gross_revenue_via_channel < 0, 0, raw.gross_revenue_via_channel) AS gross_revenue_via_channel,
       if(raw.commission_amount < 0, 0, raw.commission_amount) AS commission_amount,
       if(raw.promotion_cost < 0, 0, raw.promotion_cost) AS promotion_cost,
       if(raw.marketing_spend < 0, 0, raw.marketing_spend) AS marketing_spend,
       if(raw.total_distribution_cost < 0, 0, raw.total_distribution_cost) AS total_distribution_cost,
       export_date,
       concat_ws(',',
                 if(raw.gross_revenue_via_channel < 0, 'gross_revenue_via_channel', NULL),
                 if(raw.commission_amount < 0, 'commission_amount', NULL),
                 if(raw.promotion_cost < 0, 'promotion_cost', NULL),
                 if(raw.marketing_spend < 0, 'marketing_spend', NULL),
                 if(raw.total_distribution_cost < 0, 'total_distribution_cost', NULL)) AS repaired_columns
FROM fact_distribution_cost_daily AS raw
