SELECT store_id, row_number() OVER (ORDER BY priority_rank, store_id)::INT AS position, avg_priority_score
FROM $store_allocation_ranking
QUALIFY position <= 10
