SELECT department, rank() OVER (PARTITION BY department ORDER BY salary DESC) AS rank_in_dept,
       id, name, salary
FROM clean QUALIFY rank_in_dept <= 5
