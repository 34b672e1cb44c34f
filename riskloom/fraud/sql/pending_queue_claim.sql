-- uses: distinct_transactions
SELECT transaction_id, claimed, if(settled, 'PROCESSED', process_flag) AS process_flag,
       if(settled, TIMESTAMP '2024-02-12', processed_timestamp) AS processed_timestamp
FROM (SELECT *, process_flag = 'PENDING' AS claimed, claimed AND created_timestamp <= '2024-02-11 23:55:00' AS settled
      FROM distinct_transactions)
