-- The accounts that the uploads insert or change.
WITH old AS (
    SELECT * FROM {{accounts/union_by_name}}
    WHERE origin = 'master'
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY line_no DESC) = 1
), compared AS (
    SELECT n.account_id,
           if(o.line_no IS NULL, 'insert', 'update') AS change_type,
           [name FOR name IN [
               if(o.holder_name IS DISTINCT FROM n.holder_name, 'holder_name', NULL),
               if(o.city IS DISTINCT FROM n.city, 'city', NULL),
               if(o.balance IS DISTINCT FROM n.balance, 'balance', NULL),
               if(o.is_active IS DISTINCT FROM n.is_active, 'is_active', NULL),
               if(o.credit_limit IS DISTINCT FROM n.credit_limit, 'credit_limit', NULL),
               if(o.postal_code IS DISTINCT FROM n.postal_code, 'postal_code', NULL),
               if(o.note IS DISTINCT FROM n.note, 'note', NULL),
               if(o.tier IS DISTINCT FROM n.tier, 'tier', NULL)
           ] IF name IS NOT NULL] AS changed_columns,
           n.upload_id,
           n.line_no
    FROM {{accounts/merged_accounts}} n LEFT JOIN old o ON n.account_id IS NOT DISTINCT FROM o.account_id
    WHERE n.origin = 'upload'
)
SELECT * FROM compared WHERE change_type = 'insert' OR len(changed_columns) > 0
