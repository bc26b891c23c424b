SELECT DISTINCT md5(distributor)[:12] AS distributor_id, distributor AS btlr_org_lvl_c_desc FROM clean_sales
