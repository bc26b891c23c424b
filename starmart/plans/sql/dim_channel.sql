SELECT md5(trade_chnl_desc)[:12] AS channel_id, trade_chnl_desc, trade_group_desc, trade_type_desc
FROM channel_bronze
QUALIFY row_number() OVER (PARTITION BY trade_chnl_desc ORDER BY trade_group_desc, trade_type_desc) = 1
