WITH figures AS (
    SELECT (count(*) - count(COLUMNS(*)), min(COLUMNS(*)), max(COLUMNS(*)))
    FROM (SELECT COLUMNS('expense_ratio|return|alpha|beta|sharpe|sortino|std_dev|max_drawdown')
          FROM typed_performance)
)
SELECT column_name, it[1] AS null_count, it[2] AS min_value, it[3] AS max_value
FROM (UNPIVOT figures ON COLUMNS(*) INTO NAME column_name VALUE it)
