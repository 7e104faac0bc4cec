SELECT cid, cntry FROM tidied_locations
